"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers, each rewriting and weighting a stream of token classes, are composed into one. At the end of a
clause it emits whether the clause matched. The clause weight is the product of its arc weights: 1 for a single insult,
higher for repeated or targeted insults, and lower for reported speech. Negated insults do not count.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum, auto
from functools import cache, reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Token classes. Those before INSULT come from the lexicon; the rest are emitted by the transducers."""

    WORD = 0
    PAUSE = auto()
    STOP = auto()
    LINE = auto()
    QUOTE = auto()
    NEGATION = auto()
    DENIAL = auto()
    REPORTING = auto()
    SPEAKER = auto()
    TARGET = auto()
    POSSESSIVE = auto()
    RELATIVE = auto()
    QUANTIFIER = auto()
    INTENT = auto()
    HARM = auto()
    SLUR = auto()
    DOUBTFUL_SLUR = auto()
    INSULT = auto()
    DOUBTFUL_INSULT = auto()
    THREAT = auto()
    ABUSE = auto()
    DOUBTFUL_ABUSE = auto()


CLAUSE_TERMINATORS = (Symbol.STOP, Symbol.LINE)
PHRASE_TERMINATORS = (*CLAUSE_TERMINATORS, Symbol.PAUSE)
TRIGGERS = (Symbol.SLUR, Symbol.DOUBTFUL_SLUR, Symbol.HARM)

SCOPE_WORDS = 3
SUBJECT_WORDS = 2
MAX_COUNTED_INSULTS = 4
REPORTED_SPEECH_WEIGHT = 0.2
THREAT_WEIGHT = 2.0
TARGETED_WEIGHT = 3.0

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic transducer. `arc` maps a state and a symbol to the next state, an output and a weight."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` into `second`."""

    def arc(state: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), arc)


def _negation_arc(words_left: int, symbol: Symbol) -> Arc:
    """Suppress triggers in the phrase's next few words ("you are not an idiot") or next word ("you are no idiot")."""
    if symbol in (Symbol.NEGATION, Symbol.DENIAL):
        return SCOPE_WORDS if symbol == Symbol.NEGATION else 1, Symbol.WORD, 1.0
    output = Symbol.WORD if words_left and symbol in TRIGGERS else symbol
    return 0 if symbol in PHRASE_TERMINATORS else max(words_left - 1, 0), output, 1.0


def _insult_arc(seen: int, symbol: Symbol) -> Arc:
    """Weight a clause by its insult count, capped at MAX_COUNTED_INSULTS."""
    if symbol not in (Symbol.SLUR, Symbol.DOUBTFUL_SLUR):
        return 0 if symbol in CLAUSE_TERMINATORS else seen, symbol, 1.0
    insult_count = min(seen + 1, MAX_COUNTED_INSULTS)
    return (
        insult_count,
        Symbol.INSULT if symbol == Symbol.SLUR else Symbol.DOUBTFUL_INSULT,
        insult_count / max(seen, 1),
    )


def _threat_arc(words_left: int, symbol: Symbol) -> Arc:
    """Tag a harm verb as a threat when it closely follows an intent word, as in "going to hurt"."""
    if symbol == Symbol.INTENT:
        return SCOPE_WORDS, Symbol.WORD, 1.0
    if symbol == Symbol.HARM:
        return 0, Symbol.THREAT if words_left else Symbol.WORD, 1.0
    return 0 if symbol in PHRASE_TERMINATORS else max(words_left - 1, 0), symbol, 1.0


def _reported_speech_arc(state: tuple[bool, bool, bool, int], symbol: Symbol) -> Arc:
    """Down-weight a clause whose first insult or threat is quoted or follows a reporting verb, except for "I said"."""
    in_quote, is_reported, already_weighted, speaker_words_left = state
    if symbol in CLAUSE_TERMINATORS:
        return (in_quote and symbol != Symbol.LINE, False, False, 0), symbol, 1.0
    if symbol in (Symbol.INSULT, Symbol.DOUBTFUL_INSULT, Symbol.THREAT):
        return (
            (in_quote, False, True, 0),
            symbol,
            (
                REPORTED_SPEECH_WEIGHT
                if (in_quote or is_reported) and not already_weighted
                else 1.0
            ),
        )
    is_reported = is_reported or (symbol == Symbol.REPORTING and not speaker_words_left)
    speaker_words_left = (
        SUBJECT_WORDS if symbol == Symbol.SPEAKER else max(speaker_words_left - 1, 0)
    )
    return (
        (
            in_quote != (symbol == Symbol.QUOTE),
            is_reported,
            already_weighted,
            speaker_words_left,
        ),
        symbol,
        1.0,
    )


def _target_arc(
    state: tuple[bool, Symbol | None, Symbol | None], symbol: Symbol
) -> Arc:
    """Emit a matching clause's label at its terminator. A threat counts only if its object is a person.

    For example, "kill all of you" and "kill your family" count; "kill the job for you" and "kill your process" do not.
    """
    is_targeted, expected_symbol, label = state
    if symbol in CLAUSE_TERMINATORS:
        return (
            (False, None, None),
            label or symbol,
            TARGETED_WEIGHT if is_targeted else 1.0,
        )
    is_threat = symbol == expected_symbol
    if is_threat or symbol == Symbol.INSULT:
        label = Symbol.ABUSE
    elif symbol == Symbol.DOUBTFUL_INSULT:
        label = label or Symbol.DOUBTFUL_ABUSE
    if symbol == Symbol.THREAT:
        expected_symbol = Symbol.TARGET
    elif symbol != Symbol.QUANTIFIER:
        expected_symbol = (
            Symbol.RELATIVE if expected_symbol and symbol == Symbol.POSSESSIVE else None
        )
    state = (
        is_targeted or symbol in (Symbol.TARGET, Symbol.POSSESSIVE),
        expected_symbol,
        label,
    )
    return state, symbol, THREAT_WEIGHT if is_threat else 1.0


CASCADE = (
    Transducer(0, _negation_arc),
    Transducer(0, _insult_arc),
    Transducer(0, _threat_arc),
    Transducer((False, False, False, 0), _reported_speech_arc),
    Transducer((False, None, None), _target_arc),
)


@cache
def _build_transition_table() -> list[list[tuple[int, Symbol, float]]]:
    """Compile the cascade into a table indexed by reachable state and symbol. The start state has id 0."""
    transducer = reduce(compose, CASCADE)
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        table.append([])
        for symbol in list(Symbol)[: Symbol.INSULT]:
            next_state, output, weight = transducer.arc(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            table[-1].append((state_ids[next_state], output, weight))
    return table


def match_clauses(symbols: Iterable[int]) -> Iterator[tuple[int, Symbol, float]]:
    """Yield the end index, label (ABUSE or DOUBTFUL_ABUSE) and weight of each matching clause."""
    transitions = _build_transition_table()
    state = 0
    clause_weight = 1.0
    for index, symbol in enumerate(symbols):
        state, output, weight = transitions[state][symbol]
        clause_weight *= weight
        if symbol in CLAUSE_TERMINATORS:
            if output not in CLAUSE_TERMINATORS:
                yield index, output, clause_weight
            clause_weight = 1.0
