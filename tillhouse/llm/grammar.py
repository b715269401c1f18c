"""A finite-state grammar for detecting toxic clauses, composed of five small transducers.

Text is encoded as a sequence of word classes. The insult and threat transducers tag offensive
words. The negation and reported-speech transducers rewrite the tags within their scope, and the
target transducer emits one pattern at the end of each offending clause.
"""

import re
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

# Word and punctuation classes, followed by the intermediate tags passed between transducers.
Symbol = IntEnum(
    "Symbol",
    "WORD DOUBTFUL INSULT HARM INTENT TARGET NEGATION REPORT QUOTE COMMA STOP LINE "
    "NEGATED REPORTED SUSPECT INSULTING THREATENING",
    start=0,
)
_INPUT_SYMBOLS = [symbol for symbol in Symbol if symbol <= Symbol.LINE]
_OFFENCES = (Symbol.SUSPECT, Symbol.INSULTING, Symbol.THREATENING)
_CLAUSE_ENDS = (Symbol.COMMA, Symbol.STOP, Symbol.LINE)

# Clause patterns and their prior weights: what each adds to a text's log odds before training.
PATTERNS = {
    "negated": 0.3,
    "reported": 0.8,
    "doubtful_insult": 1.5,
    "insult": 2.8,
    "aimed_insult": 5.5,
    "piled_insults": 5.5,
    "threat": 2.0,
    "aimed_threat": 6.0,
}

# Built-in English words for each class. Insults in other languages are learned from labels.
WORD_CLASSES = {
    Symbol.INSULT: "asshole bastard clown coward creep cretin disgusting dumb fool freak idiot "
    "idiots imbecile jerk loser losers moron morons pathetic scum stupid trash ugly useless vermin "
    "worthless",
    Symbol.HARM: "beat burn destroy die hang hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "deserve deserves go going gonna hope i'll shall should want we'll will you'll",
    Symbol.TARGET: "her him them u ur you you're your yourself yourselves",
    Symbol.NEGATION: "ain't aren't didn't don't hardly isn't never nobody not wasn't weren't won't "
    "wouldn't",
    Symbol.REPORT: "accused alleged called claimed claims quoted reported said says told wrote",
    Symbol.QUOTE: '" “ ” « »',
    Symbol.COMMA: ",",
    Symbol.STOP: ". ! ? ; but",
}
SCOPE_WORDS = 4

_TOKEN_PATTERN = re.compile(r"\w+(?:'\w+)?|[\"“”«»,.!?;]")
_WORD_TO_CLASS = {
    word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
}
_REMEMBERED_WORDS = 2**18


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``step(state, symbol)`` returns the next state and the output."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, list]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def step(states, symbol):
            (self_state, symbols), other_state, output = (
                self.step(states[0], symbol),
                states[1],
                [],
            )
            for item in symbols:
                other_state, emitted = other.step(other_state, item)
                output += emitted
            return (self_state, other_state), output

        return Transducer((self.start, other.start), step)

    def tabulate(self) -> list[list[tuple[int, list]]]:
        """Build the transition table for all reachable states, with the start state at index 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            arcs = [self.step(state, symbol) for symbol in _INPUT_SYMBOLS]
            for next_state, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            table.append(
                [(state_ids[next_state], output) for next_state, output in arcs]
            )
        return table


def _update_scope(words_left: int, symbol: Symbol, trigger: Symbol) -> int:
    """Return the words left in scope. A trigger covers the next few plain words of its clause."""
    if symbol == trigger:
        return SCOPE_WORDS
    return 0 if symbol in _CLAUSE_ENDS else max(words_left - (symbol == Symbol.WORD), 0)


def _insult_transition(state, symbol):
    tags = {Symbol.INSULT: Symbol.INSULTING, Symbol.DOUBTFUL: Symbol.SUSPECT}
    return state, [tags.get(symbol, symbol)]


def _threat_transition(words_left, symbol):
    output = Symbol.THREATENING if words_left and symbol == Symbol.HARM else symbol
    return _update_scope(words_left, symbol, Symbol.INTENT), [output]


def _negation_transition(words_left, symbol):
    negated = words_left and symbol in _OFFENCES
    return _update_scope(words_left, symbol, Symbol.NEGATION), [
        Symbol.NEGATED if negated else symbol
    ]


def _reported_speech_transition(state, symbol):
    """Tag offences after a reporting verb until its sentence, or a quotation opened in it, ends."""
    if symbol == Symbol.LINE or (state, symbol) in (
        ("told", Symbol.STOP),
        ("quote", Symbol.QUOTE),
    ):
        state = "own"
    elif (state, symbol) == ("own", Symbol.REPORT):
        state = "told"
    elif (state, symbol) == ("told", Symbol.QUOTE):
        state = "quote"
    return state, [
        Symbol.REPORTED if state != "own" and symbol in _OFFENCES else symbol
    ]


def _target_transition(state, symbol):
    """Track a clause's most severe tag and any personal target, and emit its pattern at the end."""
    tag, repeated, aimed = state
    if symbol not in _CLAUSE_ENDS:
        if symbol >= Symbol.NEGATED and symbol >= tag:
            tag, repeated = symbol, symbol == tag == Symbol.INSULTING
        return (tag, repeated, aimed or symbol == Symbol.TARGET), []
    patterns = {
        Symbol.NEGATED: ["negated"],
        Symbol.REPORTED: ["reported"],
        Symbol.SUSPECT: ["doubtful_insult"],
        Symbol.INSULTING: [
            "aimed_insult" if aimed else "piled_insults" if repeated else "insult"
        ],
        Symbol.THREATENING: ["aimed_threat" if aimed else "threat"],
    }
    return (Symbol.WORD, False, False), patterns.get(tag, [])


def build_clause_grammar() -> Transducer:
    """Compose the five transducers into one that maps word classes to clause patterns."""
    cascade = [
        Transducer(None, _insult_transition),
        Transducer(0, _threat_transition),
        Transducer(0, _negation_transition),
        Transducer("own", _reported_speech_transition),
        Transducer((Symbol.WORD, False, False), _target_transition),
    ]
    return reduce(Transducer.then, cascade)


def tokenize(text: bytes) -> list[str]:
    """Split text into lowercase words and the punctuation marks used by the grammar."""
    return _TOKEN_PATTERN.findall(
        text.decode(errors="replace").lower().replace("’", "'")
    )


def unclassified_words(text: bytes) -> set[str]:
    """Return the distinct words in the text that have no built-in class."""
    return set(tokenize(text)) - _WORD_TO_CLASS.keys()


def stems_of(word: str) -> tuple[str, ...]:
    """Return a word's lexicon lookup keys: its prefixes and the full word terminated by ``$``."""
    terminated = f"{word}$"
    return terminated[:4], terminated[:5], terminated[:6], terminated[:7], terminated


class Lexicon(dict):
    """A bounded cache that maps whitespace-delimited chunks of text to grammar symbols."""

    def __init__(
        self, insult_stems: Iterable[str] = (), doubtful_stems: Iterable[str] = ()
    ):
        super().__init__()
        self._insults = frozenset(insult_stems)
        self._doubtful = frozenset(doubtful_stems)

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        symbols = self[chunk] = bytes(map(self._classify, tokenize(chunk)))
        return symbols

    def _classify(self, word: str) -> Symbol:
        if word in _WORD_TO_CLASS:
            return _WORD_TO_CLASS[word]
        stems = stems_of(word)
        if not self._insults.isdisjoint(stems):
            return Symbol.INSULT
        return Symbol.WORD if self._doubtful.isdisjoint(stems) else Symbol.DOUBTFUL

    def symbols(self, text: bytes) -> bytes:
        """Encode text as grammar input symbols, appending ``LINE`` after each line."""
        lines = [
            b"".join(map(self.__getitem__, line.split())) for line in text.split(b"\n")
        ]
        return bytes([Symbol.LINE]).join([*lines, b""])


def count_clauses(table: list[list[tuple[int, list]]], symbols: bytes) -> list[int]:
    """Run the transition table over the symbols and count clauses for each of the ``PATTERNS``."""
    counts, state = dict.fromkeys(PATTERNS, 0), 0
    for symbol in symbols:
        state, patterns = table[state][symbol]
        for pattern in patterns:
            counts[pattern] += 1
    return list(counts.values())
