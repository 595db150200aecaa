"""Byte- and word-level substring deduplication matches a brute-force sliding-window reference."""

import random
import re
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm.arrays import sliding_uint64, lengths_to_offsets
from reelkin.llm.substring_dedup import remove_repeated_passages
from reelkin.llm.suffix_dedup import (
    bounded_lcp_array,
    remove_repeated_bytes,
    suffix_array,
)
from reelkin.llm.winnowing import WinnowingParams, split_into_fragments
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    nulls_last_key,
    generate_text,
    sort_rows,
)

LAYOUTS = {
    "usual": {},
    "small blocks and hot anchors": {"block_bytes": 3_000, "hot_anchor": 4},
    "relays": {"block_bytes": 300, "hot_anchor": 8, "fan_out": 4},
}


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    passage = generate_text(1, 60)
    words = passage.split()
    texts = [
        *(
            f"{generate_text(n, n)} {passage} {generate_text(100 + n, 30)}"
            for n in range(2, 22)
        ),
        *(
            replace_random_words(generate_text(30, 300), seed, seed)
            for seed in range(12)
        ),
        *(" ".join(words[3 : 3 + n]) for n in (19, 20, 21)),
        *(passage.encode()[40 : 40 + n].decode(errors="ignore") for n in (49, 50, 51)),
        *(" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(4)),
        "\n\t ".join(words),
        " ".join([generate_text(40, 25)] * 4),
        " ".join([generate_text(40, 25)[:90]] * 3),
        "x" * 5_000,
        "x" * 70,
        "na " * 700,
        " ".join(f"echo{n} " * n for n in (19, 20, 21, 22, 60)),
        " ".join(
            " ".join([generate_text(70 + n, n)] * (20 // n + 2)) for n in range(2, 19)
        ),
        f"{generate_text(50, 30_000)} {passage}",
    ]
    rng.shuffle(texts)
    duplicate = generate_text(60, 40)
    shifted = generate_text(61, 40)
    same_id_rows = [
        (500, duplicate),
        (500, duplicate),
        (501, f"a b {shifted}"),
        (501, shifted),
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *same_id_rows,
        (None, duplicate),
        (None, generate_text(62, 30)),
    ]


def reference_repeated_spans(
    rows: list[tuple], window_size: int, within_documents: bool
):
    """Yield (doc_id, token count, removed spans, retained tokens) for each (doc_id, tokens) row."""

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - window_size + 1):
            rank = nulls_last_key(doc_id), start * within_documents
            yield start, tokens[start : start + window_size], rank

    min_rank = {}
    for row in rows:
        for _, content, rank in iter_windows(*row):
            min_rank[content] = min(min_rank.get(content, rank), rank)
    for doc_id, tokens in rows:
        removed = [False] * len(tokens)
        for start, content, rank in iter_windows(doc_id, tokens):
            if rank > min_rank[content]:
                removed[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        retained = [
            token for token, is_removed in zip(tokens, removed) if not is_removed
        ]
        yield doc_id, len(tokens), [(run[0], run[-1] + 1) for run in runs], retained


def collect_sorted(df) -> list[tuple]:
    return sort_rows(
        (i, n, [*map(tuple, spans)], text) for i, n, spans, text in df.collect()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_remove_repeated_bytes_matches_reference(spark, layout):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in make_corpus()]
    expected = [
        (*row[:3], bytes(row[3])) for row in reference_repeated_spans(rows, 50, False)
    ]
    actual = remove_repeated_bytes(documents(spark, make_corpus()), **LAYOUTS[layout])
    assert collect_sorted(actual) == sort_rows(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_remove_repeated_passages_matches_reference(spark, layout):
    rows = [
        (i, tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for i, text in make_corpus()
    ]
    expected = [
        (*row[:3], " ".join(row[3])) for row in reference_repeated_spans(rows, 20, True)
    ]
    actual = remove_repeated_passages(
        documents(spark, make_corpus()), **LAYOUTS[layout]
    )
    assert collect_sorted(actual) == sort_rows(expected)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no documents", "no text"])
def test_handles_empty_input_and_null_text(spark, remove, rows):
    result = collect_sorted(remove(documents(spark, rows)))
    assert [(*row[:3], len(row[3])) for row in result] == [(1, 0, [], 0)] * len(rows)


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4), st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_reference(period, n_periods, limit):
    symbols = [*period * n_periods, 0]
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    full_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in zip(order, order[1:])
    ]
    text = np.array(symbols, dtype=np.uint16)

    suffixes, ranks = suffix_array(text)

    assert suffixes.tolist() == order and ranks[suffixes].tolist() == sorted(order)
    bounded_lcp = bounded_lcp_array(text[suffixes - 1], limit)
    assert bounded_lcp.tolist() == [0, *(min(length, limit) for length in full_lcp)]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=200), min_size=1, max_size=5))
def test_every_window_is_in_one_fragment_and_equal_windows_share_an_anchor(texts):
    joined = "".join(texts).encode()
    offsets = lengths_to_offsets([len(text) for text in texts])
    fragments = split_into_fragments(
        sliding_uint64(np.frombuffer(joined, np.uint8)),
        offsets,
        WinnowingParams(12, 8, 8),
    )
    window_anchors = [
        (s + i, anchor) for s, n, anchor, _ in zip(*fragments) for i in range(n)
    ]
    starts = [
        s for first, end in zip(offsets, offsets[1:]) for s in range(first, end - 11)
    ]
    assert [start for start, _ in window_anchors] == starts
    content_anchors = {
        (joined[start : start + 12], anchor) for start, anchor in window_anchors
    }
    assert len(content_anchors) == len(dict(content_anchors))
