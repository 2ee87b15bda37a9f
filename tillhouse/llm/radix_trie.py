"""A compressed radix (Patricia) trie that tracks the canonical record (`owner`) of each distinct byte string."""

from collections.abc import Iterator

NODE_BYTES = 400

Terminal = tuple[bytes, tuple, int]


class _Node:
    __slots__ = ("label", "children", "owner", "copies", "weight", "spilled")

    def __init__(self, label: bytes, weight: int = 0):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner: tuple = ()
        self.copies = 0
        self.weight = weight
        self.spilled = False


class RadixTrie:
    """A trie whose terminal nodes store the minimum owner and the occurrence count for each key."""

    def __init__(self):
        self._root = _Node(b"")

    @property
    def weight(self) -> int:
        """Approximate upper bound on the memory used by the stored keys, in bytes."""
        return self._root.weight

    def insert(self, key: bytes, owner: tuple, copies: int) -> bool:
        """Add `copies` occurrences of a key. Return False without inserting if its subtree was spilled."""
        path, depth = [self._root], 0
        while depth < len(key):
            siblings = path[-1].children
            node = siblings.get(key[depth])
            if node is None:
                node = _Node(key[depth:])
            elif node.spilled:
                return False
            elif not key.startswith(node.label, depth):
                node = _split_node(
                    node,
                    _common_prefix_length(
                        node.label, key[depth : depth + len(node.label)]
                    ),
                )
            siblings[key[depth]] = node
            path.append(node)
            depth += len(node.label)
        terminal = path[-1]
        if not terminal.copies:
            for node in path:
                node.weight += len(key) + NODE_BYTES
        terminal.owner = min(terminal.owner, owner) if terminal.copies else owner
        terminal.copies += copies
        return True

    def spill(self) -> list[Terminal]:
        """Evict a large subtree and return its terminals. The last remaining key is never evicted."""
        node, prefix = self._root, b""
        while node.weight * 2 > self.weight and any(
            child.weight for child in node.children.values()
        ):
            prefix += node.label
            node = max(node.children.values(), key=lambda child: child.weight)
        if node.weight == self.weight:
            return []
        terminals = list(_iter_terminals(node, prefix))
        ancestor, depth = self._root, 0
        while ancestor is not node:
            ancestor.weight -= node.weight
            ancestor = ancestor.children[terminals[0][0][depth]]
            depth += len(ancestor.label)
        node.label, node.children, node.copies, node.weight, node.spilled = (
            node.label[:1],
            {},
            0,
            0,
            True,
        )
        return terminals

    def terminals(self) -> Iterator[Terminal]:
        """Yield `key, owner, copies` for every stored key."""
        return _iter_terminals(self._root, b"")


def _split_node(node: _Node, prefix_length: int) -> _Node:
    parent = _Node(node.label[:prefix_length], node.weight)
    node.label = node.label[prefix_length:]
    parent.children[node.label[0]] = node
    return parent


def _common_prefix_length(left: bytes, right: bytes) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low


def _iter_terminals(root: _Node, prefix: bytes) -> Iterator[Terminal]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.copies:
            yield key, node.owner, node.copies
        stack.extend((child, key) for child in node.children.values())
