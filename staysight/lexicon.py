"""Lexicons of the CAR-T study: concept patterns, section headers, dates, context cues.

Patterns are Java regular expressions applied to normalised note text
(lower-case, accents folded, same length as the original). Concept patterns
have no word boundaries, on purpose: they reproduce the study's matching.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from staysight.functions.text import FLAGS

# Concept labels, in priority order for overlapping mentions.
LABELS = (
    "hospitalisation",
    "injection",
    "cancer",
    "apherese",
    "lymphodepletion",
    "bridge",
    "bilan",
)

# The therapy itself when written out: "car", "t", then "c" or white space,
# with an optional hyphen or white space between the parts ("CAR-T cells").
CAR_T = r"car[-\s]?t[-\s]?[c\s]"

# Triggers that must be followed by a therapy mention (on the same line, or
# for hospitalisation on one of the next two lines).
HOSPITALISATION_TRIGGER = r"hospit"
INJECTION_TRIGGER = r"(?:inject|administr|infusion|j0)"
BILAN_TRIGGER = (
    r"(?:suivi|bilan|dosage|expansion|persistance|absence|ph[eé]notypage|population|d[eé]tection|recherche)"
)

# Key of the therapy pattern among the concept patterns, and how many lines
# each label's triggers reach past their own.
REACH = "_therapy"
LINES_AHEAD = {"hospitalisation": 2, "injection": 0, "bilan": 0}

# Concepts matched on their own.
CANCER = r"lymphome|ldgcb|dlbcl|lcm|mcl|myelome|leucemie|\slal\s"
APHERESE = r"aph[ée]r[èe]se"
LYMPHODEPLETION = r"lymphod[ée]pl[ée]tion|conditionnement|fludarabine|endoxan|cyclophosphamide"
BRIDGE = r"bridg"


def therapy_pattern(drug_pattern: str | None) -> str:
    """THERAPY: the written-out therapy or one of the lexicon's drug names."""
    if drug_pattern:
        return f"(?:{CAR_T}|{drug_pattern})"
    return f"(?:{CAR_T})"


def concept_patterns(drug_pattern: str | None) -> dict[str, str]:
    """One Java pattern per label, in label order.

    ``trigger.*(\\n.*)?\\n?.*THERAPY`` is written ``trigger(?:.*\\n){0,2}.*THERAPY``:
    the same matches (the last therapy of the furthest line in reach). The
    entry ``REACH`` holds THERAPY itself, by which text that no trigger can
    reach a therapy from is left out of the search.
    """
    therapy = therapy_pattern(drug_pattern)
    return {
        REACH: FLAGS + therapy,
        "hospitalisation": FLAGS + HOSPITALISATION_TRIGGER + r"(?:.*\n){0,2}.*" + therapy,
        "injection": FLAGS + INJECTION_TRIGGER + ".*" + therapy,
        "cancer": FLAGS + CANCER,
        "apherese": FLAGS + APHERESE,
        "lymphodepletion": FLAGS + LYMPHODEPLETION,
        "bridge": FLAGS + BRIDGE,
        "bilan": FLAGS + BILAN_TRIGGER + ".*" + therapy,
    }


# Section headers: (name in normalised text, section name as reported).
SECTIONS = (
    ("motif", "motif"),
    ("introduction", "introduction"),
    ("histoire de la maladie", "histoire de la maladie"),
    ("antecedents", "antecedents"),
    ("evolution", "evolution"),
    ("conclusion", "conclusion"),
    ("j0 cart", "J0 CART"),
    ("examen clinique", "examen clinique"),
    ("biologie", "biologie"),
    ("traitement de sortie", "traitement de sortie"),
    ("mode de vie", "mode de vie"),
)

_BLANK = r"[^\S\n]*"


def header_pattern(sections: Sequence[tuple[str, str]]) -> str:
    """A whole line holding only one of the header texts, optionally a colon, and any white space around."""
    names = "|".join(re.escape(name) for name, _ in sections)
    return "(?dmU)^" + _BLANK + "(" + names + ")" + "(?:" + _BLANK + ":)?" + _BLANK + "$"


# Toxicities after the infusion, and the sections that report them.
TOXICITIES = {
    "crs": "relargage cytokinique",
    "neurotoxicity": "neurotoxicite|icans",
    "cytopenia": "aplasie|neutropenie|thrombopenie",
}
TOXICITY_SECTIONS = (("evolution", "course"), ("conclusion", "outcome"), ("traitement de sortie", "outcome"))

# Sentence boundaries: after '.', '!' or '?' followed by white space, and at a
# newline followed by an upper-case letter.
SENTENCE_BOUNDARY = FLAGS + r"(?<=[.!?])(?=\s)|\n(?=\p{Lu})"

# French month names as they read after normalisation, January first.
MONTHS = (
    "janvier",
    "fevrier",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "aout",
    "septembre",
    "octobre",
    "novembre",
    "decembre",
)
_MONTH = "(?:" + "|".join(MONTHS) + ")"
_UNIT = "(?:jours|semaines|mois|ans)"
_NOT_DIGIT_BEFORE = r"(?<!\p{Nd})"
_NOT_DIGIT_AFTER = r"(?!\p{Nd})"
_NOT_LETTER_BEFORE = r"(?<!\p{L})"
_NOT_LETTER_AFTER = r"(?!\p{L})"

# Date expressions; at one start the longer form is listed first, and the
# look-arounds keep every expression on token boundaries.
DATE = FLAGS + "|".join(
    (
        _NOT_DIGIT_BEFORE + r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + _NOT_DIGIT_AFTER,
        _NOT_DIGIT_BEFORE + r"[0-9]{4}-[0-9]{2}-[0-9]{2}" + _NOT_DIGIT_AFTER,
        _NOT_DIGIT_BEFORE + r"[0-9]{1,2}\s+" + _MONTH + _NOT_LETTER_AFTER
        + r"(?:\s+[0-9]{4}" + _NOT_DIGIT_AFTER + ")?",
        _NOT_LETTER_BEFORE + _MONTH + r"\s+[0-9]{4}" + _NOT_DIGIT_AFTER,
        _NOT_LETTER_BEFORE + r"(?:avant-hier|hier|aujourd'hui)" + _NOT_LETTER_AFTER,
        _NOT_LETTER_BEFORE + r"il\s+y\s+a\s+[0-9]+\s+" + _UNIT + _NOT_LETTER_AFTER,
        _NOT_LETTER_BEFORE + r"dans\s+[0-9]+\s+" + _UNIT + _NOT_LETTER_AFTER,
    )
)
DEFAULT_DAY = 15


def _words(*words: str) -> str:
    return FLAGS + _NOT_LETTER_BEFORE + "(?:" + "|".join(words) + ")" + _NOT_LETTER_AFTER


# Context cues, matched in the mention's sentence on the normalised text. A
# cue's scope stops at a terminator such as "mais" (after NegEx and ConText).
# Each list holds whole words or word sequences as they read after normalisation.
TERMINATOR_WORDS = ("mais", "cependant", "toutefois", "neanmoins", "pourtant", "sauf")
NEGATION_WORDS = (
    "pas", "aucun", "aucune", "sans", "ni", "non", "jamais", "absence", "negatif", "negative",
    "exclu", "exclue", "elimine", "eliminee", "refus", "refuse",
)
# Denials as the second word of a mention ("injection non realisee de car-t"), and right after it ("bridge refuse").
INNER_NEGATION_WORDS = ("non", "pas", "jamais", "refusee", "annulee")
DENIAL_WORDS = (
    "exclu", "exclue", "elimine", "eliminee", "refuse", "refusee", "annule", "annulee", "non realise", "non realisee",
    "non fait", "non faite",
)
# Verbs by which a clause denies what it is about ("le lymphome n'est pas retrouve"), as participles without their endings.
DENIED_VERBS = (
    "retrouve", "realise", "fait", "effectue", "administre", "pratique", "indique", "retenu", "confirme", "observe", "envisage",
    "mis en evidence", "eu lieu", "visible", "present",
)
HYPOTHESIS_WORDS = (
    "possible", "possibles", "probable", "probablement", "eventuel", "eventuelle", "eventuellement",
    "suspicion", "suspect", "suspecte", "hypothese", "envisage", "envisagee", "envisager",
    "discuter", "a discuter", "si", "peut-etre", "prevu", "prevue", "programme", "programmee",
    "programmer", "doute", "incertain", "incertaine",
)
HISTORY_WORDS = (
    "antecedent", "antecedents", "atcd", "ancien", "ancienne", "anterieur", "anterieure",
    "historique", "deja", "precedent", "precedente", "dans les suites",
)
FAMILY_WORDS = (
    "mere", "pere", "frere", "freres", "soeur", "sœur", "soeurs", "fils", "fille", "oncle",
    "tante", "cousin", "cousine", "grand-mere", "grand-pere", "grands-parents", "famille",
    "familial", "familiale", "familiaux", "parent", "parents", "neveu", "niece",
)
# "lymphome non hodgkinien" names a disease and denies nothing.
NOT_HODGKIN = r"(?!(?<=non)\s+hodgkin)"
TERMINATORS = _words(*TERMINATOR_WORDS) + "|;"
NEGATION_CUES = _words(*NEGATION_WORDS) + NOT_HODGKIN
INNER_NEGATION_CUES = FLAGS + r"^\p{L}+\s+(?:" + "|".join(INNER_NEGATION_WORDS) + ")" + _NOT_LETTER_AFTER + NOT_HODGKIN
DENIAL_CUES = FLAGS + r"^(?:[^\p{L}]+\p{L}+){0,2}[^\p{L}]+(?:" + "|".join(DENIAL_WORDS) + ")" + _NOT_LETTER_AFTER
DENYING_VERBS = (
    FLAGS + r"(?:^|[^\p{L}])n(?:e\s+|')\p{L}+\s+(?:pas|plus|jamais)\s+(?:pu\s+)?(?:etre\s+|ete\s+)?(?:" + "|".join(DENIED_VERBS) + ")e?s?" + _NOT_LETTER_AFTER
)
# A comma between clauses or list items, and the words that join list items.
COMMA = FLAGS + r",(?!\p{Nd})"
LIST_BEFORE = _words("ou", "ni")
LIST_AFTER = FLAGS + r"^(?:[^\p{L},]+\p{L}+){0,2}[^\p{L},]+(?:ou|ni)" + _NOT_LETTER_AFTER
HYPOTHESIS_CUES = _words(*HYPOTHESIS_WORDS)
HISTORY_CUES = _words(*HISTORY_WORDS)
FAMILY_CUES = _words(*FAMILY_WORDS)
HISTORY_SECTIONS = ("antecedents",)
