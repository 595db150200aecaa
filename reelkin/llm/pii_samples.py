"""Generate synthetic training data for the PII model when a corpus has no labels.

Random values of each PII kind, along with similar-looking non-PII values, are embedded in words
sampled from the corpus. A value may follow a context keyword, a misleading keyword or no keyword.
No value belongs to a real person.
"""

import json
import random
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    xxhash64,
)

from reelkin.llm.corpus import sample_texts
from reelkin.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

LABELLED_SCHEMA = "text string, pii array<struct<kind: string, start: int, end: int>>"

# In these templates, # is any digit, N a digit from 2 to 9 and X a hexadecimal digit. Placeholders
# in braces are substituted by ``_fill_template``.
_UNAMBIGUOUS_PII_TEMPLATES = {
    "email": (
        *(
            "{word}.{word}@{word}.com",
            "{word}##@{word}.{word}.org",
            "{word} @ {word}.net",
        ),
        *(
            "{word} [at] {word} [dot] com",
            "{word}(at){word}.de",
            "{word} at {word} dot org",
        ),
    ),
    "ip": (
        *("{byte}.{byte}.{byte}.{byte}", "{byte}[.]{byte}[.]{byte}[.]{byte}"),
        *(
            "2XXX:XXX:XXXX:XXXX:XXXX:XXXX:XXX:XXXX",
            "2XXX:XXX::XXXX:XXX",
            "fe80::XXX:XXXX:XXXX:XX",
        ),
    ),
    "card": ("{card}",),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "+1 (N##) N##-####",
            "+N# ## #######",
        ),
        *(
            "0N# #### ####",
            "0N ## ## ## ##",
            "0N#/#######",
            "(0N##) ######",
            "+N#########",
        ),
    ),
    "ssn": ("{area}-N#-N###",),
    "iban": ("{iban}",),
}
_CONTEXTUAL_PII_TEMPLATES = {
    "phone": ("N##N######", "N## N## ####", "N##-####", "N## ### ###", "0N#########"),
    "ssn": ("{area}N#N###", "{area} N# N###"),
    "birthdate": (
        "{day}.{month}.{year}",
        "{month}/{day}/{year}",
        "{year}-{month}-{day}",
    ),
}
_NON_PII_TEMPLATES = (
    *_CONTEXTUAL_PII_TEMPLATES["birthdate"],
    *("#" * length for length in range(7, 13)),
    *(
        "{not_a_card}",
        "{not_a_card}",
        "{not_a_card}",
        "1############",
        "978-#-###-#####-#",
    ),
    *(
        "#.#.##",
        "#.#.#.####",
        "##.#.####.###",
        "N#.###.###",
        "# ### ###",
        "N## ### ###",
    ),
    *(
        "#.#######",
        "{year}-{year}",
        "{year} {year} {year}",
        "## ## ## ##",
        "####-####",
        "N##-####",
    ),
    *(
        "1#:N#:1#",
        "XX:XX:XX:XX:XX:XX",
        "###-#######-#######",
        "AB##############",
        "9##-##-####",
    ),
    *(
        "{word}@#.#.#",
        "{word}@2x.png",
        "{word} at #.##",
        "{word} at {word}.com",
        "{word} @ ##.##",
    ),
)
_CONTEXTUAL_NON_PII_TEMPLATES = (
    "#.#.#.#",
    "#.##.#.{byte}",
    "N##-N##-####",
    "{area}-N#-N###",
)


def generate_synthetic_samples(
    docs: DataFrame, n_samples: int = 8_000, max_texts: int = 200, seed: int = 0
) -> DataFrame:
    """Generate short texts labelled with ``pii`` spans.

    The vocabulary is sampled from at most ``max_texts`` documents. It always includes a few English
    words, so a corpus without any words still yields samples.
    """
    words = regexp_extract_all("text", lit(r"\p{L}{2,12}"), 0)
    sampled_words = (
        sample_texts(docs, max_texts).select(explode(words).alias("word")).distinct()
    )
    vocabulary = ["and", "the", "with"]
    vocabulary += [
        word for (word,) in sampled_words.orderBy(xxhash64("word")).take(n_samples)
    ]

    rng = random.Random(seed)
    samples_json = json.dumps(
        [_generate_sample(rng, vocabulary) for _ in range(n_samples)]
    )
    parsed = from_json(lit(samples_json), f"array<struct<{LABELLED_SCHEMA}>>")
    return docs.sparkSession.range(0, 1, 1, 1).select(inline(parsed))


def _generate_sample(rng: random.Random, words: list[str]) -> dict:
    kind, template, keyword = _choose_sample_spec(rng)
    prefix = " ".join(rng.choices(words, k=rng.randint(0, 6))) + rng.choice("    \n(")
    if keyword:
        keyword = rng.choice([keyword, keyword, keyword.title(), keyword.upper()])
        prefix += keyword + rng.choice(
            [" ", " ", ": ", ". ", " no. ", f" {rng.choice(words)} "]
        )
    value = _fill_template(rng, template, words)
    suffix = rng.choice(
        [" ", " ", " ", ", ", ". ", ") ", "\n", _fill_template(rng, " ##/## ", words)]
    )
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    text = prefix + value + suffix + " ".join(rng.choices(words, k=3))
    return {"text": text, "pii": [span] if kind else []}


def _choose_sample_spec(rng: random.Random) -> tuple[str | None, str, str | None]:
    """Choose a sample's kind (None for non-PII), value template and optional context keyword."""
    draw = rng.random()
    if draw < 0.35:
        kind = rng.choice(list(_UNAMBIGUOUS_PII_TEMPLATES))
        return (
            kind,
            rng.choice(_UNAMBIGUOUS_PII_TEMPLATES[kind]),
            rng.choice([rng.choice(CONTEXT_KEYWORDS[kind]), None]),
        )
    if draw < 0.5:
        kind = rng.choice(list(_CONTEXTUAL_PII_TEMPLATES))
        return (
            kind,
            rng.choice(_CONTEXTUAL_PII_TEMPLATES[kind]),
            rng.choice(CONTEXT_KEYWORDS[kind]),
        )
    if draw < 0.57:
        return (
            None,
            rng.choice(_CONTEXTUAL_NON_PII_TEMPLATES),
            rng.choice(NON_PII_KEYWORDS),
        )
    return (
        None,
        rng.choice(_NON_PII_TEMPLATES),
        rng.choice([rng.choice(NON_PII_KEYWORDS), None, None]),
    )


def _fill_template(rng: random.Random, template: str, words: list[str]) -> str:
    symbols = {"#": string.digits, "N": string.digits[2:], "X": string.hexdigits[:16]}
    field_generators = {
        "word": lambda: rng.choice(words).lower(),
        "byte": lambda: rng.randint(1, 255),
        "area": lambda: f"{rng.randint(1, 665):03}",
        "day": lambda: f"{rng.randint(1, 28):0{rng.randint(1, 2)}}",
        "month": lambda: f"{rng.randint(1, 12):0{rng.randint(1, 2)}}",
        "year": lambda: rng.randint(1930, 2025),
        "card": lambda: _generate_card_number(rng, error=0),
        "not_a_card": lambda: _generate_card_number(rng, error=rng.randint(1, 9)),
        "iban": lambda: _generate_iban(rng),
    }
    parts = []
    for literal, field, _, _ in string.Formatter().parse(template):
        parts += [rng.choice(symbols.get(symbol, symbol)) for symbol in literal]
        parts += [str(field_generators[field]())] if field else []
    return "".join(parts)


def _generate_card_number(rng: random.Random, error: int) -> str:
    """Generate a card number whose Luhn check digit is off by ``error`` (0 for a valid number)."""
    issuer = rng.choice(["4", "4", "51", "55", "22", "37", "6011"])
    group_bounds = (0, 4, 10, 15) if issuer == "37" else (0, 4, 8, 12, 16)
    payload = issuer + "".join(
        rng.choices(string.digits, k=group_bounds[-1] - len(issuer) - 1)
    )
    luhn_sum = sum(
        sum(divmod(int(d) * (2 - position % 2), 10))
        for position, d in enumerate(payload[::-1])
    )
    number = payload + str((error - luhn_sum) % 10)
    return rng.choice(["", "", " ", "-", "."]).join(
        number[a:b] for a, b in zip(group_bounds, group_bounds[1:])
    )


def _generate_iban(rng: random.Random) -> str:
    country, length = rng.choice(
        [("DE", 18), ("ES", 20), ("FR", 23), ("BE", 12), ("GB", 14)]
    )
    bank_code = "".join(
        rng.choices(string.ascii_uppercase, k=4 if country == "GB" else 0)
    )
    account = bank_code + "".join(rng.choices(string.digits, k=length))
    as_number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    iban = f"{country}{98 - as_number % 97:02}{account}"
    return rng.choice(["", " "]).join(iban[i : i + 4] for i in range(0, len(iban), 4))
