"""An abuse detection grammar composed of five weighted finite-state transducers over word classes.

The first two emit ``MATCH`` for abusive word patterns. The others pass symbols through and weight
them by context. A clause's score is the sum of its match weights times its boundary weight.
"""

from functools import cache

from rulescope.llm.transducers import Arc, Transducer

OTHER = "other"
INSULT = "insult"
INTENSIFIER = "intensifier"
INTENT = "intent"
HARM = "harm"
PERSON = "person"
NEGATOR = "negator"
SPEECH = "speech"
QUOTE = "quote"
CLAUSE_END = "clause end"
LINE_END = "line end"
MATCH = "match"
BOUNDARY_SYMBOLS = (CLAUSE_END, LINE_END)

# Lowercase lexicon for the closed word classes: English, then German, French and Spanish.
CLASS_WORDS = {
    INTENSIFIER: "absolute complete fucking such total utter verdammter espèce sale maldito pedazo",
    INTENT: "gonna going hope i'll shall should we'll will werde werden vais allons voy vamos",
    HARM: "hang hurt kill lynch murder rape shoot stab strangle töten umbringen tuer matar matarte",
    PERSON: "he her him she them they you you're your yourself du dich dir toi tu vous eres usted",
    NEGATOR: "aren't don't isn't never no nobody not wasn't won't kein nicht nie jamais pas nunca",
    SPEECH: "alleged called claimed quoted said says told wrote nannte sagte dit traité dijo llamó",
    QUOTE: '" “ ” „ « »',
    CLAUSE_END: ". ! ? ; but aber mais pero",
}

# Match weight multipliers, and the scope of intent and negation in words.
INTENSIFIED = 1.5
THREAT = 2.0
TARGETED = 2.0
NEGATED = 0.1
REPORTED = 0.1
SCOPE_WORDS = 3


@cache
def compose() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    grammar = Transducer.compile(
        _insult_transition, False, [OTHER, INSULT, LINE_END, *CLASS_WORDS]
    )
    for transition, initial_state in (
        (_threat_transition, 0),
        (_target_transition, False),
        (_negation_transition, 0),
        (_reported_speech_transition, None),
    ):
        grammar = grammar.then(
            Transducer.compile(transition, initial_state, grammar.outputs)
        )
    return grammar


def build_word_classes() -> dict[str, str]:
    """Map each predefined word and punctuation mark to its word class."""
    word_classes = {
        word: word_class
        for word_class, words in CLASS_WORDS.items()
        for word in words.split()
    }
    return word_classes | {"\n": LINE_END}


def _insult_transition(intensified: bool, symbol: str) -> Arc:
    """Emit a match for an insult, upweighted if it directly follows an intensifier."""
    if symbol == INSULT:
        return Arc(False, MATCH, INTENSIFIED if intensified else 1.0)
    return Arc(symbol == INTENSIFIER, symbol)


def _threat_transition(reach: int, symbol: str) -> Arc:
    """Emit a match for a harm verb only within the scope of an intent word."""
    if symbol == HARM and reach:
        return Arc(0, MATCH, THREAT)
    return Arc(_update_scope(reach, symbol, INTENT), symbol)


def _target_transition(names_person: bool, symbol: str) -> Arc:
    """Upweight a clause that mentions a person, either before or after its matches."""
    if symbol in BOUNDARY_SYMBOLS:
        return Arc(False, symbol, TARGETED if names_person else 1.0)
    return Arc(names_person or symbol == PERSON, symbol)


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight matches within the scope of a negator."""
    weight = NEGATED if symbol == MATCH and reach else 1.0
    return Arc(_update_scope(reach, symbol, NEGATOR), symbol, weight)


def _reported_speech_transition(opened_by: str | None, symbol: str) -> Arc:
    """Downweight matches after a speech verb in the same clause, or in quotes on the same line."""
    if symbol == QUOTE:
        return Arc(None if opened_by == QUOTE else QUOTE, symbol)
    if symbol == LINE_END or symbol == CLAUSE_END and opened_by == SPEECH:
        return Arc(None, symbol)
    if symbol == SPEECH:
        return Arc(opened_by or SPEECH, symbol)
    return Arc(opened_by, symbol, REPORTED if symbol == MATCH and opened_by else 1.0)


def _update_scope(reach: int, symbol: str, trigger: str) -> int:
    """Return the number of words left in the last trigger's scope, reset at clause boundaries."""
    if symbol == trigger:
        return SCOPE_WORDS
    return 0 if symbol in BOUNDARY_SYMBOLS else max(reach - 1, 0)
