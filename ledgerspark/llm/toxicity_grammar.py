"""Pattern grammar for toxic clauses, built by composing small transducers.

The input is a clause encoded as a sequence of word classes. ``_insult_arcs`` and ``_threat_arcs``
can each rewrite a word to ``MATCH``, and a path is accepted if it has exactly one match.
``_target_arcs``, ``_negation_arcs`` and ``_reported_speech_arcs`` weight that match by its context.
A clause's weight is the sum over accepted paths, so "you idiot" scores much higher than
"not an idiot" or "he was called an idiot".
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from ledgerspark.llm.transducers import Arc, Transducer

ALPHABET = (
    "word insult violence intent person negator reporter quote pause match".split()
)
WORD, INSULT, VIOLENCE, INTENT, PERSON, NEGATOR, REPORTER, QUOTE, PAUSE, MATCH = (
    ALPHABET
)

# English words and punctuation for each closed class. Insults are weighted and can be learned.
CUES = {
    VIOLENCE: "beat burn choke destroy die hurt kill murder punch shoot stab strangle torture",
    INTENT: "deserve deserves go going gonna hope i'll shall should wanna want we'll will",
    PERSON: "he he's her him she she's them they they're u you you're your yourself yourselves",
    NEGATOR: "ain't aren't didn't don't hardly isn't never no nobody nor not wasn't won't wouldn't",
    REPORTER: "alleged called claimed quoted reported said says shouted testified told wrote",
    QUOTE: '" “ ” « »',
    PAUSE: ", : but",
}

# Common English insults, keyed by the probability that one occurrence makes a text toxic.
INSULTS = {
    0.9: "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scum scumbag",
    0.6: "dumb jerk loser losers pathetic stupid worthless",
    0.3: "clown creep disgusting fool freak garbage liar pig trash ugly vermin",
}

# Number of following words that a cue applies to.
_CONTEXT_WINDOW = 3
_AIMED, _NEGATED, _REPORTED = 2.0, 0.1, 0.15
_THREAT_WEIGHT = 0.9


def build_toxicity_grammar() -> Transducer:
    """Compose the grammar rules into a single transducer over ``ALPHABET``."""
    transducers = (
        Transducer.from_rule(ALPHABET, 0, _insult_arcs),
        Transducer.from_rule(ALPHABET, (0, 0), _threat_arcs),
        Transducer.from_rule(ALPHABET, False, _single_match_arcs, final=float),
        Transducer.from_rule(ALPHABET, (0, False), _target_arcs),
        Transducer.from_rule(ALPHABET, 0, _negation_arcs),
        Transducer.from_rule(ALPHABET, (False, False), _reported_speech_arcs),
    )
    return reduce(Transducer.then, transducers)


def _insult_arcs(state: int, symbol: str) -> Iterator[Arc]:
    """Rewrite ``INSULT`` to ``MATCH``. The lexicon also tags each insult as a regular word."""
    yield state, MATCH if symbol == INSULT else symbol, 1.0


def _threat_arcs(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
    """Match an intent cue followed by a violence cue and a person, as in "I will hurt you"."""
    intent_window, violence_window = state
    if violence_window and symbol == PERSON:
        yield (0, 0), MATCH, _THREAT_WEIGHT * _AIMED
    violence_window = (
        _CONTEXT_WINDOW
        if intent_window and symbol == VIOLENCE
        else _decrement_window(violence_window, symbol)
    )
    yield (
        (
            _CONTEXT_WINDOW
            if symbol == INTENT
            else _decrement_window(intent_window, symbol)
        ),
        violence_window,
    ), symbol, 1.0


def _single_match_arcs(matched: bool, symbol: str) -> Iterator[Arc]:
    if not (matched and symbol == MATCH):
        yield matched or symbol == MATCH, symbol, 1.0


def _target_arcs(state: tuple[int, bool], symbol: str) -> Iterator[Arc]:
    """Upweight a match when a person is mentioned shortly before or immediately after it."""
    person_window, after_untargeted_match = state
    is_targeted = (symbol == MATCH and person_window) or (
        symbol == PERSON and after_untargeted_match
    )
    next_window = (
        _CONTEXT_WINDOW + 1
        if symbol == PERSON
        else _decrement_window(person_window, symbol)
    )
    yield (next_window, symbol == MATCH and not person_window), symbol, (
        _AIMED if is_targeted else 1.0
    )


def _negation_arcs(window: int, symbol: str) -> Iterator[Arc]:
    """Downweight a match shortly after a negator. Intent and violence cues extend the window."""
    restart_window = symbol == NEGATOR or (window and symbol in (INTENT, VIOLENCE))
    weight = _NEGATED if window and symbol == MATCH else 1.0
    yield (
        _CONTEXT_WINDOW if restart_window else _decrement_window(window, symbol)
    ), symbol, weight


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Downweight a match inside quotation marks or between a reporting verb and a pause."""
    reported, quoted = state
    weight = _REPORTED if (reported or quoted) and symbol == MATCH else 1.0
    reported = symbol == REPORTER or (reported and symbol != PAUSE)
    yield (reported, quoted != (symbol == QUOTE)), symbol, weight


def _decrement_window(window: int, symbol: str) -> int:
    return 0 if symbol == PAUSE else max(window - 1, 0)
