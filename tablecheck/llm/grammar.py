"""A weighted finite-state grammar for insults and threats, composed from five small transducers.

Each transducer reads one input symbol per word and emits an output symbol with a weight. Composition
feeds one transducer's output to the next and multiplies their weights. A clause has a match wherever
the last transducer emits ``MATCH``.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

SYMBOLS = OTHER, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, MATCH = (
    range(10)
)

# The grammar's closed word classes. Insults are an open class: see ``toxicity.SEED_INSULTS``.
WORD_CLASSES = {
    HARM: "beat burn choke destroy hurt kill murder punch shoot stab strangle",
    INTENT: "going gonna i'll shall should wanna want we'll will",
    TARGET: "he her him she them they u you you're your yourself",
    NEGATION: "ain't aren't can't don't isn't jamais never nicht not nunca wasn't won't wouldn't",
    REPORT: "alleged called claimed claims quoted reported said says shouted told wrote",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but",
}

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with start state 0. ``arcs[state][symbol]`` is (next state, output symbol, weight)."""

    arcs: list[list[Arc]]

    @classmethod
    def build(
        cls, start: Hashable, transition: Callable[[Hashable, int], Arc]
    ) -> "Transducer":
        """Number the states reachable from ``start`` via ``transition`` and build their transition table."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append([])
            for symbol in SYMBOLS:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output to ``other``."""

        def transition(state, symbol):
            first_state, intermediate, first_weight = self.arcs[state[0]][symbol]
            second_state, output, second_weight = other.arcs[state[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return self.build((0, 0), transition)

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the position and weight of each match in a clause."""
        state = 0
        for position, symbol in enumerate(symbols):
            state, output, weight = self.arcs[state][symbol]
            if output == MATCH:
                yield position, weight


def build_negation_transducer(weight: float, window_size: int = 4) -> Transducer:
    """Build a transducer that down-weights up to ``window_size`` words after a negation, stopping at a pause."""

    def transition(remaining, symbol):
        next_state = (
            window_size
            if symbol == NEGATION
            else 0 if symbol == PAUSE else max(remaining - 1, 0)
        )
        return next_state, symbol, weight if remaining else 1.0

    return Transducer.build(0, transition)


def build_reported_speech_transducer(weight: float) -> Transducer:
    """Build a transducer that down-weights words inside quotation marks or after a reporting verb."""

    def transition(state, symbol):
        if symbol == QUOTE:
            state = "direct" if state == "quoted" else "quoted"
        elif symbol == REPORT and state == "direct":
            state = "reported"
        return state, symbol, 1.0 if state == "direct" else weight

    return Transducer.build("direct", transition)


def target(weight: float, window_size: int = 4) -> Transducer:
    """Build a transducer that up-weights an insult within ``window_size`` words after its target."""

    def transition(remaining, symbol):
        return (
            window_size if symbol == TARGET else max(remaining - 1, 0),
            symbol,
            weight if remaining and symbol == INSULT else 1.0,
        )

    return Transducer.build(0, transition)


def build_threat_transducer(window_size: int = 3) -> Transducer:
    """Build a transducer matching intent, harm and target in order, each within ``window_size`` words of the last."""

    def transition(state, symbol):
        expected, remaining = state
        if symbol == expected == TARGET:
            return (INTENT, 0), MATCH, 1.0
        if symbol == INTENT or symbol == expected:
            return (HARM if symbol == INTENT else TARGET, window_size), symbol, 1.0
        return (
            (
                (expected, remaining - 1)
                if remaining > 1 and symbol != PAUSE
                else (INTENT, 0)
            ),
            symbol,
            1.0,
        )

    return Transducer.build((INTENT, 0), transition)


def build_insult_transducer() -> Transducer:
    """Build a transducer that matches every insult."""
    return Transducer.build(
        0, lambda state, symbol: (state, MATCH if symbol == INSULT else symbol, 1.0)
    )


def toxicity_grammar(
    negated: float = 0.2, reported: float = 0.3, targeted: float = 1.5
) -> Transducer:
    """Compose all five transducers. Each argument is the weight multiplier for a match in that context."""
    return reduce(
        Transducer.then,
        [
            build_reported_speech_transducer(reported),
            build_negation_transducer(negated),
            target(targeted),
            build_threat_transducer(),
            build_insult_transducer(),
        ],
    )
