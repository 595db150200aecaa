"""A radix trie (Morrison, JACM 1968) for exact deduplication of whole texts."""

from bisect import bisect_left
from collections.abc import Iterator


class _Node:
    """A trie node: its edge label, children keyed by first byte, and rows whose text ends here."""

    __slots__ = ("children", "edge", "lowest_id", "rows")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, _Node] = {}
        self.lowest_id: int | None = None
        self.rows: list[tuple[int, int]] = []


class RadixTrie:
    """A trie that stores shared prefixes once. Operations are iterative, so depth is unlimited."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    def insert(self, text: bytes, doc_id: int, row: int) -> None:
        """Insert a text, recording its document id and row index."""
        terminal = self._descend(text)
        terminal.rows.append((row, doc_id))
        if terminal.lowest_id is None or doc_id < terminal.lowest_id:
            terminal.lowest_id = doc_id

    def later_copies(self) -> Iterator[int]:
        """Yield the duplicate rows: those whose text was also inserted with a lower document id."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            yield from (row for row, doc_id in node.rows if doc_id > node.lowest_id)

    def _descend(self, text: bytes) -> _Node:
        """Return the terminal node for ``text``, creating it if necessary."""
        node, depth = self._root, 0
        while depth < len(text):
            child = node.children.get(text[depth])
            if child is None:
                child = _Node(text[depth:])
            elif not text.startswith(child.edge, depth):
                child = _split_edge(
                    child, _common_prefix_length(child.edge, text, depth)
                )
            node.children[text[depth]] = child
            node, depth = child, depth + len(child.edge)
        return node


def _common_prefix_length(edge: bytes, text: bytes, depth: int) -> int:
    view = memoryview(edge)

    def has_mismatch_through(index: int) -> bool:
        return not text.startswith(view[: index + 1], depth)

    return bisect_left(range(len(edge)), True, key=has_mismatch_through)


def _split_edge(node: _Node, prefix_length: int) -> _Node:
    """Split the edge into ``node`` after ``prefix_length`` bytes and return the new parent."""
    parent = _Node(node.edge[:prefix_length])
    node.edge = node.edge[prefix_length:]
    parent.children[node.edge[0]] = node
    return parent
