"""A word trie that tracks the last BPE token of the prefix at each node.

Dropping the last token of a BPE encoding leaves the encoding of the remaining prefix, so the last
token of each prefix determines all encodings. It can be computed from a node's ancestors: of the
tokens that end at the node, exactly one does not merge with the last token of the preceding prefix
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Words with a common prefix reuse
this computation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sluicebox.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
)
from sluicebox.llm.tokens.vocabulary import BASE_RANK, WORD_END, Vocabulary

NO_TOKEN = -1
# Per-matcher limit on cached state transitions and token compatibility checks. Once it is reached,
# uncached results are recomputed on every lookup.
MAX_CACHE_ENTRIES = 1_000_000


class WordTrie:
    """An implicit trie over distinct words sorted in byte order.

    Each word adds one branch off the previous word's path. Iterating over the branches in order is
    therefore a depth-first traversal, so the trie needs no pointers.
    """

    def __init__(self, words: pa.Array, matcher: "TokenMatcher") -> None:
        self._words = words
        self._matcher = matcher

    def last_tokens(self) -> Iterator[tuple[int, list[int]]]:
        """Compute the last token of every prefix, visiting each node once.

        For each word, yields the length of its common prefix with the previous word and the last
        token at each node on its path, indexed by depth. The list is the traversal stack and is
        mutated in place on the next iteration.
        """
        state_stack = [self._matcher.start]
        token_stack = [NO_TOKEN]
        for prefix_length, suffix in self._branches():
            del state_stack[prefix_length + 1 :], token_stack[prefix_length + 1 :]
            state = state_stack[prefix_length]
            for symbol in suffix:
                state = state[symbol]
                for token, prev_index, can_follow in state.endings:
                    if can_follow[token_stack[prev_index]]:
                        break
                state_stack.append(state)
                token_stack.append(token)
            yield prefix_length, token_stack

    def _branches(self) -> Iterator[tuple[int, str]]:
        for batch_slice in iter_batch_slices(self._words):
            overlap = min(batch_slice.start, 1)
            data, offsets = get_bytes_and_offsets(
                self._words[batch_slice.start - overlap : batch_slice.stop]
            )
            symbols = data.astype("<u2")
            if self._matcher.vocabulary.marks_word_ends:
                symbols[offsets[1:] - 1] += WORD_END
            prefix_lengths = _common_prefix_lengths(symbols, offsets)[overlap:]
            starts, ends = offsets[overlap:-1] + prefix_lengths, offsets[overlap + 1 :]
            text = symbols.tobytes().decode("utf-16-le")
            suffixes = [
                text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield from zip(prefix_lengths.tolist(), suffixes)


def _common_prefix_lengths(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of each word's longest common prefix with the previous word."""
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths[1:], lengths[:-1])
    indices = concat_ranges(offsets[1:-1], min_lengths)
    is_mismatch = (
        symbols[indices] != symbols[indices - np.repeat(lengths[:-1], min_lengths)]
    )
    mismatches = np.append(np.flatnonzero(is_mismatch), len(indices))
    pair_starts = lengths_to_offsets(min_lengths)[:-1]
    match_lengths = mismatches[np.searchsorted(mismatches, pair_starts)] - pair_starts
    return np.concatenate([[0], np.minimum(match_lengths, min_lengths)])


class TokenMatcher:
    """Finds the tokens that end at a trie node and checks which tokens can be adjacent.

    Implemented as an Aho-Corasick automaton over the vocabulary, with lazily created states.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.token_lengths = [len(token_text) for token_text in vocabulary.spellings]
        self._room = MAX_CACHE_ENTRIES
        self._merge_ranks = dict(zip(vocabulary.halves, vocabulary.ranks))
        self._tokens = {
            token_text: token
            for token, token_text in enumerate(vocabulary.spellings)
            if len(token_text) == 1 or vocabulary.halves[token]
        }
        self._beginnings = {
            token_text[:length]
            for token_text in self._tokens
            for length in range(len(token_text) + 1)
        }
        self._states: dict[str, _State] = {}
        self.start = self.state_after("")

    def state_after(self, symbols: str) -> "_State":
        """Return the state for the longest suffix of ``symbols`` that is a prefix of some token."""
        while symbols not in self._beginnings:
            symbols = symbols[1:]
        if symbols not in self._states:
            matches = self.state_after(symbols[1:]).endings if symbols else ()
            token = self._tokens.get(symbols)
            if token is not None and self._can_arise(token):
                matches = (
                    (token, -len(symbols), _TokenCompatibilityCache(self, token)),
                    *matches,
                )
            self._states[symbols] = _State(self, symbols, matches)
        return self._states[symbols]

    def stay_apart(self, left: int, right: int, rank_limit: float = np.inf) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes the tokens' own merges in reverse order to check each pair adjacent at the boundary.
        """
        ranks = self.vocabulary.ranks
        merge_pairs = self.vocabulary.halves
        while self._merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = merge_pairs[left][1]
            elif ranks[right] > BASE_RANK:
                # Merges with equal rank are applied left to right.
                rank_limit = ranks[right] + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def remember[Answer](self, cache: dict, key: object, value: Answer) -> Answer:
        """Return ``value``, caching it under ``key`` unless the cache limit has been reached."""
        if self._room:
            cache[key] = value
            self._room -= 1
        return value

    def _can_arise(self, token: int) -> bool:
        """Return whether the token is reachable, i.e. BPE encodes its text as this single token."""
        merge_pair = self.vocabulary.halves[token]
        rank = self.vocabulary.ranks[token]
        return (
            not merge_pair
            or all(map(self._can_arise, merge_pair))
            and self.stay_apart(*merge_pair, rank)
        )


class _State(dict):
    """An automaton state that maps each symbol to the next state.

    ``endings`` holds the token matches that end at this state, longest first.
    """

    def __init__(self, matcher: TokenMatcher, symbols: str, matches: tuple) -> None:
        self.matcher = matcher
        self.symbols = symbols
        self.endings = matches

    def __missing__(self, symbol: str) -> "_State":
        return self.matcher.remember(
            self, symbol, self.matcher.state_after(self.symbols + symbol)
        )


class _TokenCompatibilityCache(dict):
    """Maps a preceding token to whether ``token`` can follow it in a valid encoding."""

    def __init__(self, matcher: TokenMatcher, token: int) -> None:
        self.matcher, self.token = matcher, token
        self[NO_TOKEN] = True

    def __missing__(self, prev_token: int) -> bool:
        return self.matcher.remember(
            self, prev_token, self.matcher.stay_apart(prev_token, self.token)
        )
