"""Compile SPDX markup templates into word-level automata and match them against texts.

``<<beginOptional>> ... <<endOptional>>`` marks an optional region, and regions can be nested.
``<<var;name="...";match="...">>`` matches up to ``MAX_VARIABLE_WORDS`` words which, lowercased and
joined by spaces, satisfy a regular expression. All other text must match word for word, ignoring
ASCII case, punctuation and whitespace.
"""

import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assayer.llm.words import ALPHANUMERIC, Words, change_mask

MAX_VARIABLE_WORDS = 12

_TAG = re.compile(r'(<<(?:"[^"]*"|[^">])*>>)')
_ATTRIBUTE = re.compile(r'(\w+)="([^"]*)"')
_WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")


class Tokens:
    """A batch of tokenized texts, with each word encoded as its vocabulary index (-1 if unknown)."""

    def __init__(self, texts: pa.Array, vocabulary: list[bytes]) -> None:
        self.words = Words(pc.ascii_lower(texts), ALPHANUMERIC)
        self.spelled = self.words.spelled()
        vocab_array = pa.array(vocabulary, pa.large_binary())
        self.codes = pc.index_in(self.spelled, vocab_array).fill_null(-1).to_numpy()
        self.code_of = {word: code for code, word in enumerate(vocabulary)}

    def room(self, paths: np.ndarray) -> np.ndarray:
        """Return the number of words remaining in the text for each path ``(start, next word)``."""
        return self.words.bounds[self.words.text_of(paths[:, 0]) + 1] - paths[:, 1]


class _WordEdge(NamedTuple):
    """A transition that consumes one literal word."""

    word: bytes

    def follow(self, paths: np.ndarray, tokens: Tokens) -> np.ndarray:
        paths = paths[tokens.room(paths) > 0]
        return paths[tokens.codes[paths[:, 1]] == tokens.code_of[self.word]] + (0, 1)


class _VariableEdge(NamedTuple):
    """A transition that consumes up to ``MAX_VARIABLE_WORDS`` words matching a pattern."""

    pattern: re.Pattern

    def follow(self, paths: np.ndarray, tokens: Tokens) -> np.ndarray:
        extended_paths = []
        for (start, pos), remaining in zip(paths.tolist(), tokens.room(paths).tolist()):
            lookahead = tokens.spelled[
                pos : pos + min(remaining, MAX_VARIABLE_WORDS)
            ].to_pylist()
            for count in range(len(lookahead) + 1):
                if self.pattern.fullmatch(
                    b" ".join(lookahead[:count]).decode(errors="replace")
                ):
                    extended_paths.append((start, pos + count))
        return np.array(extended_paths, np.int64).reshape(-1, 2)


class Automaton:
    """A template compiled to an acyclic nondeterministic finite automaton (NFA).

    ``edges[s]`` is the transition from state ``s`` to the next, and ``skips[s]`` holds the epsilon
    transitions past the optional regions that start at ``s``. The last state is the accepting state.
    """

    def __init__(self, markup: str) -> None:
        self.edges: list[_WordEdge | _VariableEdge] = []
        self.skips: dict[int, set[int]] = defaultdict(set)
        optional_stack, n_mandatory_words = [], 0
        for index, segment in enumerate(_TAG.split(markup)):
            if index % 2 == 0:
                words = _WORD.findall(segment.encode().lower())
                self.edges += map(_WordEdge, words)
                n_mandatory_words += 0 if optional_stack else len(words)
            elif segment.startswith("<<beginOptional"):
                optional_stack.append(len(self.edges))
            elif segment.startswith("<<endOptional") and optional_stack:
                self.skips[optional_stack.pop()].add(len(self.edges))
            elif segment.startswith("<<var"):
                pattern = dict(_ATTRIBUTE.findall(segment)).get("match", ".*")
                self.edges.append(_VariableEdge(re.compile(pattern, re.IGNORECASE)))
            else:
                raise ValueError(f"unexpected {segment} in a template")
        if optional_stack or not n_mandatory_words:
            raise ValueError(
                "a template must close its optional regions and have mandatory words"
            )

    def vocabulary(self) -> set[bytes]:
        """Return the template's literal words."""
        return {edge.word for edge in self.edges if isinstance(edge, _WordEdge)}

    def matches(self, tokens: Tokens) -> np.ndarray:
        """Return the start and end word indices of each match not contained in another match.

        All paths advance together, one state at a time. A match always starts at a literal word:
        leading variables are skipped because the search is unanchored.
        """
        paths_by_state = defaultdict(list)
        start_states = {0}
        for state, edge in enumerate(self.edges):
            if state in start_states:
                start_states |= self.skips[state]
                if isinstance(edge, _VariableEdge):
                    start_states.add(state + 1)
                else:
                    starts = np.flatnonzero(tokens.codes == tokens.code_of[edge.word])
                    paths_by_state[state + 1].append(
                        np.column_stack([starts, starts + 1])
                    )
            paths = _merge_unique(paths_by_state.pop(state, []))
            if len(paths):
                paths_by_state[state + 1].append(edge.follow(paths, tokens))
                for target_state in self.skips[state]:
                    paths_by_state[target_state].append(paths)
        spans = _merge_unique(paths_by_state[len(self.edges)])
        spans = spans[np.lexsort((-spans[:, 1], spans[:, 0]))]
        return spans[change_mask(np.maximum.accumulate(spans[:, 1]))]


def _merge_unique(path_arrays: list[np.ndarray]) -> np.ndarray:
    if len(path_arrays) == 1:
        return path_arrays[0]
    return (
        np.unique(np.concatenate(path_arrays), axis=0)
        if path_arrays
        else np.zeros((0, 2), np.int64)
    )
