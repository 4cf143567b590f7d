"""Compile license templates in SPDX-style markup into word-level automata.

    <<beginOptional>> ... <<endOptional>>      optional text; regions may be nested
    <<var;name="...";match="one|the other">>   any one of the alternatives
    <<var;name="...";match=".{1,8}">>          wildcard matching one to eight words

All other text is required and must match word for word. Case, punctuation and whitespace are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from modelvane.llm.arrays import row_indices_at, concat_ranges, run_starts
from modelvane.llm.words import TokenizedTexts

_TAG = re.compile("<<(.*?)>>", re.DOTALL)
_VARIABLE = re.compile(r'var;(?:.*;)?\s*match="([^"]*)"', re.DOTALL)
_WORD_WILDCARD = re.compile(r"\.\{(\d+),(\d+)\}")

# An automaton run: its start word offset, exclusive end offset, and number of literal (non-wildcard) words matched.
RUN_DTYPE = np.dtype([("start", np.int64), ("end", np.int64), ("n_wording", np.int64)])


@dataclass(frozen=True)
class Transition:
    """A transition to state `target` that consumes the word hashes in `wording`, or any `least` to `most` words."""

    target: int
    wording: tuple[int, ...] = ()
    least: int = 0
    most: int = 0

    def advance(self, runs: np.ndarray, words: TokenizedTexts) -> np.ndarray:
        """Return the runs that result from applying this transition. Runs never cross a document boundary."""
        remaining_words = (
            words.offsets[row_indices_at(runs["start"], words.offsets) + 1]
            - runs["end"]
        )
        if self.most:
            branch_counts = np.maximum(
                np.minimum(remaining_words, self.most) - self.least + 1, 0
            )
            runs = np.repeat(runs, branch_counts)
            runs["end"] += concat_ranges(self.least, branch_counts)
            return runs
        runs = runs[remaining_words >= len(self.wording)]
        for offset, word_hash in enumerate(self.wording):
            if not len(runs):
                break
            runs = runs[words.hashes[runs["end"] + offset] == word_hash]
        runs["end"] += len(self.wording)
        runs["n_wording"] += len(self.wording)
        return runs


@dataclass(frozen=True)
class Automaton:
    """An NFA stored as each state's outgoing `transitions`. All lead forward; state `len(transitions)` accepts."""

    transitions: tuple[tuple[Transition, ...], ...]

    @classmethod
    def compile(cls, template: str) -> Automaton:
        states: list[list[Transition]] = []
        open_regions: list[int] = []
        for position, part in enumerate(_TAG.split(template)):
            next_state = len(states) + 1
            if position % 2 == 0:
                states.append([Transition(next_state, _hash_words(part))])
            elif part == "beginOptional":
                open_regions.append(len(states))
            elif part == "endOptional" and open_regions:
                states[open_regions.pop()].append(Transition(len(states)))
            elif not (variable := _VARIABLE.fullmatch(part)):
                raise ValueError(f"unexpected markup <<{part}>>")
            elif wildcard := _WORD_WILDCARD.fullmatch(variable[1]):
                states.append(
                    [
                        Transition(
                            next_state, least=int(wildcard[1]), most=int(wildcard[2])
                        )
                    ]
                )
            else:
                states.append(
                    [
                        Transition(next_state, _hash_words(choice))
                        for choice in variable[1].split("|")
                    ]
                )
        if open_regions:
            raise ValueError("an optional region is not closed")
        automaton = cls(tuple(map(tuple, states)))
        automaton.first_words()
        return automaton

    def first_words(self, state: int = 0) -> set[int]:
        """Return the hashes of the words that can start a run from `state`."""
        if state == len(self.transitions) or any(
            transition.most for transition in self.transitions[state]
        ):
            raise ValueError("a template must begin with wording")
        outgoing = self.transitions[state]
        return {
            word
            for transition in outgoing
            for word in transition.wording[:1] or self.first_words(transition.target)
        }

    def search(self, words: TokenizedTexts) -> np.ndarray:
        """Return the accepted runs across all texts, keeping the one with the most literal words per start or end.

        All runs advance together, one state at a time. Runs are deduplicated by end offset, so a state never holds
        more runs than there are words.
        """
        starts = np.flatnonzero(
            np.isin(words.hashes, np.array(list(self.first_words()), np.uint64))
        )
        initial_runs = np.zeros(len(starts), RUN_DTYPE)
        initial_runs["start"] = initial_runs["end"] = starts
        runs_by_state = defaultdict(
            list, {0: [initial_runs], len(self.transitions): [initial_runs[:0]]}
        )
        for state, outgoing in enumerate(self.transitions):
            if state in runs_by_state and len(
                runs := _best_runs_by("end", np.concatenate(runs_by_state.pop(state)))
            ):
                for transition in outgoing:
                    runs_by_state[transition.target].append(
                        transition.advance(runs, words)
                    )
        return _best_runs_by(
            "start",
            _best_runs_by("end", np.concatenate(runs_by_state[len(self.transitions)])),
        )


def _hash_words(text: str) -> tuple[int, ...]:
    return tuple(TokenizedTexts.of(pa.array([text])).hashes.tolist())


def _best_runs_by(field: str, runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by `field`, preferring the most literal words, then the shortest span."""
    runs = runs[
        np.lexsort((runs["end"] - runs["start"], -runs["n_wording"], runs[field]))
    ]
    return runs[run_starts(runs[field])]
