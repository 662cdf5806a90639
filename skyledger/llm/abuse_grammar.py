"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers each take a word's role and a flag for whether an earlier transducer marked the word as
completing an abusive phrase, and assign an arc weight. The first two mark insults and threats; the others scale the
weight for targeting, negation and reported speech. They compose into one transition table that scores a clause in a
single pass.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence

# English lexicon by role in a clause. A comma is a break, and quotation marks are expected as “ and ”.
ROLE_WORDS = {
    "insult": "asshole bastard bitch clown cretin disgusting dumb dumbass fool freak idiot idiotic idiots imbecile "
    "jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless",
    "intensifier": "absolute complete damn fucking such total utter",
    "intent": "deserve deserves go going gonna hope i'll shall should want we'll will",
    "violence": "beat destroy hurt kill murder punch shoot stab strangle",
    "doom": "burn die rot suffer",
    "target": "u ur ya you you're your yourself yourselves",
    "third_party": "he he's she she's they they're",
    "speaker": "i i've we we've",
    "negation": "ain't aren't can't cannot didn't don't isn't never no nobody not wasn't weren't won't wouldn't",
    "report": "according alleged called claimed claims quoted reported said says shouted testified told wrote yelled",
    "filler": "a all am an are be is just really so the to very was were",
    "break": ",",
    "contrast": "although but however yet",
    "quote": "“",
    "unquote": "”",
}
ROLES = ("other", *ROLE_WORDS)

# Scope of a target, intent or negation, in words (excluding fillers).
CONTEXT_WINDOW = 3

# Speech attribution states: each voice has an abuse weight and its transitions by role.
_VOICE_TRANSITIONS = {"speaker": "speaker", "report": "reported", "quote": "quoted"}
VOICES = {
    0: (1.0, _VOICE_TRANSITIONS),
    "speaker": (1.0, dict.fromkeys(ROLES, 0) | _VOICE_TRANSITIONS | {"report": 0}),
    "reported": (0.1, {"quote": "cited", "unquote": 0, "contrast": 0}),
    "quoted": (0.5, {"report": "cited", "unquote": 0}),
    "cited": (0.1, {"unquote": 0}),
}

# Maps (state, role, input mark) to (next state, output mark, weight). Every transducer starts in state 0.
Transducer = Callable[[Hashable, str, bool], tuple[Hashable, bool, float]]
Machine = list[dict[str, tuple[int, float]]]


def _decay_window(reach: int, role: str) -> int:
    return reach if role in ("filler", "intensifier", "insult") else max(reach - 1, 0)


def insults(intensified: int, role: str, marked: bool) -> tuple[int, bool, float]:
    """Mark an insult, with a higher weight after an intensifier or another insult."""
    next_state = (
        intensified if role == "filler" else int(role in ("insult", "intensifier"))
    )
    return (
        next_state,
        marked or role == "insult",
        1.5 if role == "insult" and intensified else 1.0,
    )


def threats(state: Hashable, role: str, marked: bool) -> tuple[Hashable, bool, float]:
    """Mark an intent-violence-target sequence ("I'll hurt you") or doom after intent and target ("you should die")."""
    intent, violence, target = state or (0, 0, 0)
    if (role == "target" and violence) or (role == "doom" and intent and target):
        return 0, True, 2.0
    next_state = (
        CONTEXT_WINDOW if role == "intent" else _decay_window(intent, role),
        1 if role == "violence" and intent else _decay_window(violence, role),
        CONTEXT_WINDOW if role == "target" else _decay_window(target, role),
    )
    return next_state if any(next_state) else 0, marked, 1.0


def targets(state: Hashable, role: str, marked: bool) -> tuple[Hashable, bool, float]:
    """Weight abuse aimed at the reader highest, followed by direct abuse of a third party ("they are scum")."""
    reach, weight = (
        {"target": (CONTEXT_WINDOW, 3.0), "third_party": (1, 2.0)}.get(role)
        or state
        or (0, 1.0)
    )
    remaining = (
        reach if role in ("target", "third_party") else _decay_window(reach, role)
    )
    return (remaining, weight) if remaining else 0, marked, weight if marked else 1.0


def negations(reach: int, role: str, marked: bool) -> tuple[int, bool, float]:
    """Heavily downweight negated abuse. A break or a contrast ends the negation's scope."""
    next_state = (
        CONTEXT_WINDOW
        if role == "negation"
        else 0 if role in ("break", "contrast") else _decay_window(reach, role)
    )
    return next_state, marked, 0.05 if marked and reach else 1.0


def reported_speech(
    voice: Hashable, role: str, marked: bool
) -> tuple[Hashable, bool, float]:
    """Downweight abuse heavily after a reporting verb, and moderately when it is only in quotation marks.

    First-person reports ("I told you") and anything the author adds after a "but" keep their full weight.
    """
    weight, transitions = VOICES[voice]
    return transitions.get(role, voice), marked, weight if marked else 1.0


CASCADE = (insults, threats, targets, negations, reported_speech)


def compose_transducers(cascade: Sequence[Transducer] = CASCADE) -> Machine:
    """Build a table mapping each reachable product state and role to the next state and weight (0 if unmarked)."""
    states = [(0,) * len(cascade)]
    state_ids, machine = {states[0]: 0}, []
    for state in states:
        arcs = {}
        for role in ROLES:
            next_state, marked, weight = (), False, 1.0
            for transducer, substate in zip(cascade, state):
                substate, marked, factor = transducer(substate, role, marked)
                next_state = (*next_state, substate)
                weight = weight * factor
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[role] = state_ids[next_state], weight * marked
        machine.append(arcs)
    return machine


def score_clause(machine: Machine, clause: Iterable[tuple[str, float]]) -> float:
    """Return the total abuse score of a clause, given a (role, confidence) pair for each word."""
    state, total = 0, 0.0
    for role, confidence in clause:
        state, weight = machine[state][role]
        total += weight * confidence
    return total
