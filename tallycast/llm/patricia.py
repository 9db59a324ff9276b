"""A compressed radix trie of byte strings (Morrison 1968) that can spill whole subtrees to limit memory use."""

from collections.abc import Iterator
from dataclasses import dataclass, field

# Estimated Python memory overhead per node and per ``claims`` entry, excluding the label bytes.
_NODE_BYTES = 400
_ENTRY_BYTES = 100


@dataclass
class Terminal:
    """Data stored for a string: its smallest id, its number of copies, and the ``(id, copies)`` of each insertion."""

    owner: int
    copies: int = 0
    claims: list[tuple[int, int]] = field(default_factory=list)


@dataclass
class _Node:
    label: bytes
    children: dict[int, "_Node | None"] = field(
        default_factory=dict
    )  # By first byte; None marks a spilled subtree.
    terminal: Terminal | None = None


def _common_prefix_length(label: bytes, text: bytes, start: int) -> int:
    """Return the length of the longest common prefix of ``label`` and ``text[start:]``."""
    if text.startswith(label, start):
        return len(label)
    prefix_len, step = 0, 1
    while step:
        if text.startswith(label[prefix_len : prefix_len + step], start + prefix_len):
            prefix_len, step = prefix_len + step, step * 2
        else:
            step //= 2
    return prefix_len


def _walk(stack: list[tuple[bytes, _Node, _Node]]) -> Iterator[tuple[bytes, _Node]]:
    """Traverse ``(prefix, parent, node)`` subtrees depth-first. If stopped early, unvisited ones stay on ``stack``."""
    while stack:
        prefix, _, node = stack.pop()
        text = prefix + node.label
        stack.extend((text, node, child) for child in node.children.values() if child)
        yield text, node


class PatriciaTrie:
    """Groups equal strings by comparing all their bytes. ``size`` is the estimated memory use in bytes."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.size = 0

    def insert(self, text: bytes, identifier: int, copies: int = 1) -> bool:
        """Insert ``copies`` of a string. Return False, leaving the trie unchanged, if its subtree was spilled."""
        node, depth = self._root, 0
        while depth < len(text):
            first_byte = text[depth]
            if first_byte not in node.children:
                node.children[first_byte] = _Node(text[depth:])
                self.size += len(text) - depth + _NODE_BYTES
            child = node.children[first_byte]
            if child is None:
                return False
            prefix_len = _common_prefix_length(child.label, text, depth)
            if prefix_len < len(child.label):
                split_node = node.children[first_byte] = _Node(
                    child.label[:prefix_len], {child.label[prefix_len]: child}
                )
                child.label = child.label[prefix_len:]
                child = split_node
                self.size += _NODE_BYTES
            node, depth = child, depth + prefix_len
        terminal = node.terminal = node.terminal or Terminal(identifier)
        terminal.owner = min(terminal.owner, identifier)
        terminal.copies += copies
        terminal.claims.append((identifier, copies))
        self.size += _ENTRY_BYTES
        return True

    def __iter__(self) -> Iterator[tuple[bytes, Terminal]]:
        return (
            (text, node.terminal)
            for text, node in _walk([(b"", self._root, self._root)])
            if node.terminal
        )

    def spill(self, target_bytes: int) -> Iterator[tuple[bytes, Terminal]]:
        """Evict subtrees down to about ``target_bytes``, keeping at least one string. Return the evicted strings."""
        pending, self.size = [(b"", self._root, self._root)], 0
        for _, node in _walk(pending):
            entries = node.terminal.claims if node.terminal else ()
            self.size += len(node.label) + _NODE_BYTES + _ENTRY_BYTES * len(entries)
            if entries and self.size >= target_bytes:
                break
        for _, parent, node in pending:
            parent.children[node.label[0]] = None
        return ((text, node.terminal) for text, node in _walk(pending) if node.terminal)
