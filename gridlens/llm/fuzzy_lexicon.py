"""A lexicon trie searched with Levenshtein automata.

The states of a word's automaton are pairs of a trie node and the edits made so far, for all
terms at once.  Sets of such states are made deterministic when first needed and then kept,
so that most words end after a few steps.
"""

from __future__ import annotations

STEM, WORD = "stem", "word"


def edits_allowed(term: str) -> int:
    """One edit from five letters on, two from eight."""
    return (len(term) >= 5) + (len(term) >= 8)


class FuzzyLexicon:
    """Finds the term a word stands for: ``terms`` are whole words, ``stems`` begin words."""

    def __init__(self, terms: list[str], stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[dict[str, str]] = [{}]
        self.reach = [0]
        for kind, entries in ((WORD, terms), (STEM, stems)):
            for entry in entries:
                node, edits = 0, edits_allowed(entry) if kind == WORD else 0
                self.reach[0] = max(self.reach[0], edits)
                for letter in entry:
                    node = self.children[node].setdefault(letter, len(self.children))
                    if node == len(self.children):
                        self.children.append({})
                        self.ends.append({})
                        self.reach.append(0)
                    self.reach[node] = max(self.reach[node], edits)
                self.ends[node][kind] = entry
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.stem_at: list[str | None] = []  # of each state
        self.word_at: list[tuple[str, int] | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        todo, held = list(pairs), set()
        while todo:  # a letter of the term left out costs an edit
            node, edits = todo.pop()
            if edits > self.reach[node] or (node, edits) in held:
                continue
            held.add((node, edits))
            todo += [(child, edits + 1) for child in self.children[node].values()]
        key = frozenset(held)
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.stem_at.append(min((self.ends[n][STEM] for n, e in key if e == 0 and STEM in self.ends[n]),
                                    default=None))
            words = [(e, self.ends[n][WORD]) for n, e in key
                     if WORD in self.ends[n] and e <= edits_allowed(self.ends[n][WORD])]
            self.word_at.append(min(words)[::-1] if words else None)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            for other, child in self.children[node].items():
                after.add((child, edits + (other != letter)))
            after.add((node, edits + 1))
        self.steps[state][letter] = self._state(after)
        return self.steps[state][letter]

    def match(self, word: str) -> tuple[str, int] | None:
        """The entry with the fewest edits, and their number; a stem needs its exact letters."""
        state = self.start
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if self.stem_at[state]:
                return self.stem_at[state], 0
            if not self.sets[state]:
                return None
        return self.word_at[state]
