"""Encoding by merges as a table over prefixes.

For every prefix of a text exactly one token can end its encoding.  Storing that
token for each prefix gives the encoding of the whole text by walking back, lets
a text grow without encoding its start again, and takes time linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick


class PrefixTable:
    """Merging vocabulary: ``tokens`` gives every id its text, ``ranks`` the
    order in which merges to it happen, lowest first.  Of merges with equal
    ranks the leftmost comes first.  Every character has a token of its own."""

    def __init__(self, tokens: dict[int, str], ranks: dict[int, int]):
        self.tokens, self.ranks = tokens, ranks
        self.lengths = {token: len(text) for token, text in tokens.items()}
        self.ids = {text: token for token, text in tokens.items()}
        self.merged = {text: ranks[token] for token, text in tokens.items() if len(text) > 1}
        self.never = max(ranks.values(), default=0) + 2
        self.halves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[int, bool] = {}
        found = ahocorasick.Automaton()
        for token, text in tokens.items():
            if len(text) > 1:
                halves = self._halves(text)
                if halves is None:  # merging never gives this token
                    continue
                self.halves[token] = halves
            found.add_word(text, (token, len(text)))
        found.make_automaton()
        self.matches = found.iter

    def _halves(self, text: str) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``text``, if merging it gives one token."""
        parts = list(text)
        while len(parts) > 2:
            rank, at = min((self.merged.get(a + b, self.never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.never:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ids[parts[0]], self.ids[parts[1]]

    def _stand(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their joined text is encoded.

        Undoes merges from the latest to the earliest and looks whether the
        tokens that met at the border would have merged before.
        """
        tokens, ranks, halves, merged = self.tokens, self.ranks, self.halves, self.merged
        before = self.never
        while True:
            if merged.get(tokens[left] + tokens[right], before) < before:
                return False
            if left in halves and (right not in halves or ranks[left] > ranks[right]):
                before, left = ranks[left], halves[left][1]
            elif right in halves:
                before, right = ranks[right] + 1, halves[right][0]
            else:
                return True

    def last_tokens(self, text: str, known: list[int] | None = None) -> list[int]:
        """The last token of the encoding of every prefix of ``text``.

        ``known`` holds the tokens of a prefix done before: those of the whole
        text before an append, or those up to an edit.
        """
        pairs, last = self.pairs, list(known or [])
        done = len(last)
        # All tokens that end at each character; only one of them goes with the token before it.
        for at, (token, length) in self.matches(text):
            if at < done:
                continue
            if at >= length:
                pair = last[at - length] << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._stand(last[at - length], token)
                if not fits:
                    continue
            last.append(token)
            done += 1
        return last

    def walk_back(self, last: list[int]) -> list[int]:
        """Token ids of the text whose ``last_tokens`` are given."""
        lengths, ids, end = self.lengths, [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= lengths[ids[-1]]
        return ids[::-1]

    def encode_each(self, texts: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Texts with their token ids, in sorted order, so that each goes on
        from the prefix it shares with the one before."""
        before, last = "", []
        for text in sorted(texts):
            whole = self.ids.get(text)
            if whole is not None and (whole in self.halves or len(text) == 1):
                yield text, [whole]
                continue
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            before, last = text, self.last_tokens(text, last[:shared])
            yield text, self.walk_back(last)
