"""A weighted finite-state grammar for detecting abusive clauses.

A text is represented as a sequence of word classes and rewritten by a cascade of five small transducers. The first two
detect insults and threats, the third resolves their target, and the last two reclassify those that are negated or in
reported speech. They are composed into a single transducer, so each text is scanned once, with one lookup per word.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import reduce

N_SYMBOLS = 18
# Input symbols: word and punctuation classes.
(
    WORD,
    ABUSE,
    INTENSIFIER,
    INTENT,
    VIOLENCE,
    TARGET,
    NEGATION,
    REPORTING,
    QUOTE,
    PAUSE,
    STOP,
    LINE,
) = range(12)
# Output symbols: MENACE (a threat with no target yet), followed by the scored patterns.
MENACE, INSULT, AIMED_INSULT, THREAT, NEGATED, REPORTED = range(12, N_SYMBOLS)
PATTERNS = {
    "insults": INSULT,
    "aimed_insults": AIMED_INSULT,
    "threats": THREAT,
    "negated": NEGATED,
    "reported": REPORTED,
}

PUNCTUATION = {QUOTE: '"', PAUSE: ",:()", STOP: ".!?;", LINE: "\n"}
# Common words of each class in English, German, French and Spanish. "ll" and "t" come from tokenizing "'ll" and "n't".
WORD_CLASSES = {
    ABUSE: "asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum stupid worthless arschloch dummkopf trottel abruti connard crétin imbécile estúpido idiota imbécil",
    INTENSIFIER: "absolute bloody complete damn fucking so such total utter verdammter sale maldito",
    INTENT: "going gonna ll shall should wanna want will werde werden allons vais vamos voy",
    VIOLENCE: "beat burn destroy hurt kill murder punch shoot stab strangle töten umbringen tuer matar",
    TARGET: "you your yourself yourselves dein dich dir du euch te toi tu vous eres tú usted",
    NEGATION: "cannot hardly never no nobody not t kein keine nicht nie jamais pas nunca",
    REPORTING: "alleged called calls claimed quoted reported said says shouted wrote "
    "nannte sagte dit traité dijo llamó",
    PAUSE: "although because but however aber mais pero",
}

BOUNDARIES = (PAUSE, STOP, LINE)
ATTACKS = (INSULT, AIMED_INSULT, THREAT)
# Scope of each trigger class, as the number of subsequent words it applies to.
INTENT_REACH = 3
TARGET_REACH = 4
MENACE_REACH = 3
NEGATION_REACH = 4
PLAIN_WEIGHT = 0.8

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with start state 0. ``arcs[state][symbol]`` is ``(next_state, output, weight)``."""

    arcs: list[list[Arc]]

    @classmethod
    def of(
        cls, start_state: Hashable, transition: Callable[[Hashable, int], Arc]
    ) -> Transducer:
        """Build the transition table for all states reachable from ``start_state``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in range(N_SYMBOLS):
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output into ``other`` and multiplies their weights."""

        def transition(state_pair: tuple[int, int], symbol: int) -> Arc:
            next_state, intermediate_symbol, weight = self.arcs[state_pair[0]][symbol]
            other_next_state, output, other_weight = other.arcs[state_pair[1]][
                intermediate_symbol
            ]
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer.of((0, 0), transition)


def _update_scope(remaining: int, symbol: int, trigger: int, scope_size: int) -> int:
    """Return the number of words left in the scope opened by ``trigger``. A clause boundary closes the scope."""
    return (
        scope_size
        if symbol == trigger
        else 0 if symbol in BOUNDARIES else max(0, remaining - 1)
    )


def _insult_transition(intensified: bool, symbol: int) -> Arc:
    """Detect insults such as "idiot", with a higher weight when intensified, as in "utter idiot"."""
    if symbol == ABUSE:
        return True, INSULT, 1.0 if intensified else PLAIN_WEIGHT
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(intent: int, symbol: int) -> Arc:
    """Detect a violent word in the scope of an intent word: "going to hurt" matches, but "hurt" alone does not."""
    return (
        _update_scope(intent, symbol, INTENT, INTENT_REACH),
        MENACE if intent and symbol == VIOLENCE else symbol,
        1.0,
    )


def _target_transition(state: tuple[int, int], symbol: int) -> Arc:
    """Detect targeted insults and threats, such as "you are an idiot" and "will hurt you".

    A threat gets a lower weight when the pronoun comes first, as in "te voy a matar".
    """
    target_scope, menace_scope = state
    next_state = _update_scope(
        target_scope, symbol, TARGET, TARGET_REACH
    ), _update_scope(menace_scope, symbol, MENACE, MENACE_REACH)
    if symbol == TARGET and menace_scope:
        return (TARGET_REACH, 0), THREAT, 1.0
    if symbol == MENACE and target_scope:
        return next_state, THREAT, PLAIN_WEIGHT
    return (
        next_state,
        AIMED_INSULT if symbol == INSULT and target_scope else symbol,
        1.0,
    )


def _negation_transition(negation: int, symbol: int) -> Arc:
    """Reclassify attacks in the scope of a negation, as in "you are not an idiot"."""
    output = NEGATED if negation and symbol in ATTACKS else symbol
    return _update_scope(negation, symbol, NEGATION, NEGATION_REACH), output, 1.0


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Reclassify attacks that are quoted or follow a reporting verb such as "said" in the same sentence.

    An unclosed quote ends at the end of its line.
    """
    in_reported_speech, in_quotes = state
    output = (
        REPORTED if (in_reported_speech or in_quotes) and symbol in ATTACKS else symbol
    )
    in_reported_speech = symbol == REPORTING or (
        in_reported_speech and symbol not in (STOP, LINE)
    )
    return (
        (in_reported_speech, symbol != LINE and in_quotes != (symbol == QUOTE)),
        output,
        1.0,
    )


def build_abuse_grammar() -> Transducer:
    """Compose the five transducers into one."""
    rules = [
        (False, _insult_transition),
        (0, _threat_transition),
        ((0, 0), _target_transition),
        (0, _negation_transition),
        ((False, False), _reported_speech_transition),
    ]
    return reduce(
        Transducer.compose,
        (Transducer.of(start_state, transition) for start_state, transition in rules),
    )


def score_clauses(
    grammar: Transducer, symbols: Sequence[int], weights: Sequence[float]
) -> list[float]:
    """Return the total score of the matching clauses for each of ``PATTERNS``.

    A match's weight is the product of its word and arc weights. Matches within a clause are combined as independent
    evidence (noisy-OR), so a clause scores at most 1 per pattern regardless of how many words match.
    """
    arcs, state = grammar.arcs, 0
    totals = dict.fromkeys(PATTERNS.values(), 0.0)
    no_match_probs = {}
    for position, symbol in enumerate([*symbols, LINE]):
        state, output, weight = arcs[state][symbol]
        if output > MENACE:
            no_match_probs[output] = no_match_probs.get(output, 1.0) * (
                1.0 - weight * weights[position]
            )
        elif no_match_probs and symbol in BOUNDARIES:
            for pattern, no_match_prob in no_match_probs.items():
                totals[pattern] += 1.0 - no_match_prob
            no_match_probs = {}
    return list(totals.values())
