"""BPE vocabulary and prefix tables, which store the last token of each byte prefix.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair. So among the tokens that are suffixes of a prefix, only one can follow the last token of the
bytes before it. Storing that token for each prefix encodes all prefixes at once, and appending
bytes never requires looking back further than the length of the longest token.
"""

import base64
import math
from pathlib import Path


class Vocabulary:
    """Tokens indexed by rank. Lower ranks merge first, and a token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.tokens = {
            rank: token for token, rank in sorted(ranks.items(), key=lambda x: x[1])
        }
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, token in self.tokens.items():
            if len(token) > 1:
                self._halves[rank] = self._last_merge(token, rank)
                self._merged[self._halves[rank]] = rank

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a rank file with one space-separated Base64 token and rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split_pos in range(1, len(token)):
            parts = token[:split_pos], token[split_pos:]
            pair = tuple(map(self.ranks.get, parts))
            available = [
                len(part) == 1 or part_id in self._halves
                for part, part_id in zip(parts, pair)
            ]
            if all(available) and self.may_follow(*pair):
                return pair
        raise ValueError(f"token {rank} is no merge of two tokens of lower rank")

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the two tokens' concatenated bytes as exactly this pair.

        Merges are undone in reverse order. The pair is invalid if the two parts at the boundary
        would ever merge before the merge just undone. Rank ties go to the leftmost merge.
        """
        merge_pairs = self._halves
        merge_ranks = self._merged
        rank_limit = math.inf
        while merge_ranks.get((left, right), math.inf) >= rank_limit:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                rank_limit, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def extend(self, last_tokens: list[int], piece: bytes) -> None:
        """Extend a partial prefix table in place until it has one entry per byte of ``piece``."""
        get_rank = self.ranks.get
        may_follow = self.may_follow
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = get_rank(piece[start:end])
                if token is not None and (
                    not start or may_follow(last_tokens[start - 1], token)
                ):
                    last_tokens.append(token)
                    break

    def encoding(self, last_tokens: list[int]) -> list[int]:
        """Return the token ids for a prefix table, or for several pieces' concatenated tables."""
        ids, end = [], len(last_tokens)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]
