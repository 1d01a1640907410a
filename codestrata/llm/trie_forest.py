"""Trie construction for one range of sorted conversations, using union-find over adjacent common prefixes.

Adjacent conversations are merged in descending order of common prefix length, and each union creates or extends the
branching node at that depth. Only nodes on the paths to the range's first and last conversation can have members in
other ranges. These stay *open*; all others are finalized and contracted into the totals of their nearest open
ancestor. The open nodes of adjacent ranges are then merged by the same procedure.
"""

import hashlib
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

TURN_DIGEST_BYTES = 16
_NO_MEMBER_ID = 2**63 - 1


@dataclass(slots=True)
class Node:
    """A trie node for the first ``depth`` turns of ``path``.

    Its totals cover the conversations that end here and its finalized children. ``path`` holds one digest per turn,
    and ``words`` the word count of each turn. ``is_bound`` marks the first and last conversation of a range.
    """

    path: bytes
    words: list[int]
    depth: int
    conv_id: int = _NO_MEMBER_ID
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    is_bound: bool = False
    is_open: bool = False
    chains: list[dict] = field(default_factory=list)

    def absorb(self, other: "Node") -> None:
        """Merge in the totals of another entry for the same trie node."""
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.is_bound |= other.is_bound
        self.is_open |= other.is_open
        self.chains += other.chains


def node_key(path: bytes) -> bytes:
    """Return a key that identifies the node at the end of ``path`` consistently across ranges."""
    return hashlib.blake2b(path, digest_size=16).digest()


class Forest:
    """The contracted trie of nodes from adjacent ranges. With ``is_whole``, no other range exists and no node stays open.

    ``open_nodes`` are the input to later merges. ``chains`` are the finalized parts: each is a branching or terminal
    node together with the single-child nodes leading to it. The ``parent_conv_id`` of a chain below an open node is not
    known yet, so the chain stores that node's key as ``parent`` instead.
    """

    def __init__(self, nodes: list[Node], is_whole: bool = False):
        self.open_nodes: list[Node] = []
        self.chains: list[dict] = []
        nodes = sorted([Node(b"", [], 0), *nodes], key=lambda node: node.path)
        boundary_nodes = [node for node in nodes if node.is_bound]
        for node in nodes:
            node.is_open = node.is_bound = not is_whole and (
                node is boundary_nodes[0] or node is boundary_nodes[-1]
            )

        root = self._unite(nodes)
        if is_whole:
            self.chains.append(self._finish(root, [0]))
        else:
            self._leave_open(root)

    def _unite(self, nodes: list[Node]) -> Node:
        parents = list(range(len(nodes)))
        subtree_roots = list(nodes)

        def find(index: int) -> int:
            while parents[index] != index:
                parents[index] = index = parents[parents[index]]
            return index

        prefix_lengths = [
            _common_prefix_turns(prev.path, curr.path) for prev, curr in pairwise(nodes)
        ]
        for edge in sorted(
            range(len(prefix_lengths)), key=prefix_lengths.__getitem__, reverse=True
        ):
            left, right = find(edge), find(edge + 1)
            parents[right] = left
            subtree_roots[left] = self._raised(
                subtree_roots[left], prefix_lengths[edge]
            )
            subtree_roots[left].absorb(
                self._raised(subtree_roots[right], prefix_lengths[edge])
            )
        return subtree_roots[find(0)]

    def _raised(self, node: Node, depth: int) -> Node:
        """Return the ancestor at ``depth`` of the subtree root ``node``. Deeper nodes take part in no further unions."""
        if node.depth == depth:
            return node
        ancestor = Node(node.path, node.words, depth, is_open=node.is_open)
        if node.is_open:
            self._leave_open(node)
            return ancestor
        chain = self._finish(node, node.words[depth : node.depth])
        ancestor.conv_id, ancestor.n_convs, ancestor.n_children = (
            node.conv_id,
            node.n_convs,
            1,
        )
        ancestor.n_leaves, ancestor.saved, ancestor.chains = (
            chain["n_leaves"],
            chain["savings"][-1],
            [chain],
        )
        return ancestor

    def _finish(self, node: Node, word_counts: list[int]) -> dict:
        """Finalize ``node`` and return the chain that ends in it, with ``savings`` accumulated bottom-up."""
        self.chains += (
            chain | {"parent_conv_id": node.conv_id} for chain in node.chains
        )
        savings = accumulate(
            ((node.n_convs - 1) * n_words for n_words in reversed(word_counts)),
            initial=node.saved,
        )
        return {
            "node": node_key(node.path[: node.depth * TURN_DIGEST_BYTES]),
            "conv_id": node.conv_id,
            "depth": node.depth,
            "n_convs": node.n_convs,
            "n_children": node.n_children,
            "n_leaves": node.n_leaves or 1,
            "savings": list(savings)[1:],
        }

    def _leave_open(self, node: Node) -> None:
        node.path, node.words = (
            node.path[: node.depth * TURN_DIGEST_BYTES],
            node.words[: node.depth],
        )
        key = node_key(node.path)
        self.chains += (chain | {"parent": key} for chain in node.chains)
        node.chains = []
        if node.n_convs:
            self.open_nodes.append(node)


def _common_prefix_turns(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    suffix_bits = (
        int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    ).bit_length()
    return (8 * min_length - suffix_bits) // (8 * TURN_DIGEST_BYTES)
