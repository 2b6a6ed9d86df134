"""Candidate segment generation and segment-level feature extraction.

An entity spans at most ``MAX_TOKENS`` adjacent candidate tokens. A token is marked as a candidate
by its shape (a digit, an at sign, a leading capital or one of ``FORMATS``) or by its context: it is
part of an assigned value, a cue word, or within the context window after one. All other tokens are
background, so each region of adjacent candidate tokens can be decoded independently. Training
extends ``CUES`` with the words needed to make its labelled spans candidates.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from sluicebox.llm.crf import Segment
from sluicebox.llm.pii.patterns import (
    extract_digits,
    iban_remainder,
    is_card_number,
    is_ipv4,
)
from sluicebox.llm.prose import FUNCTION_WORDS

MAX_TOKENS = 8
CONTEXT_CHARS = 40
CONTEXT_WORDS = 3

TOKEN = re.compile(
    r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?![\w-]|\.\w)"
    r"|\(\+?[0-9]+\)"
    r"|\+?\w++(?:(?:[-.%+@/'!#$&*]{1,2}| ?[(\[](?:at|dot)[)\]] ?)\w++)*+"
)
KEY_PREFIXES = tuple(
    """AKIA ASIA AIza ghp_ gho_ ghu_ ghs_ glpat- sk- sk_live_ pk_live_ rk_live_ xoxb- xoxp-
    eyJ""".split()
)
ACCESS_KEY = rf"(?:{'|'.join(KEY_PREFIXES)})[\w.-]{{16,}}"
# Any string matching one of FORMATS contains at least one of these indicators.
CODE_INDICATOR = re.compile(rf"[0-9@:]|[(\[]at[)\]]|(?<![^\W_]){ACCESS_KEY}")
QUOTES = ('"', "'", "`")
QUOTED = re.compile(
    "|".join(rf"{q}(?:[^\s{q}]++ ?){{1,{MAX_TOKENS}}}+{q}" for q in QUOTES)
)
# An assigned value: a short quoted string, or everything up to the next whitespace, "=" or ":".
ASSIGNED = re.compile(rf"[=:]>?(?=\s*+({QUOTED.pattern}|[^\s=:]++))")
TOKEN_SEPARATORS = frozenset(["", " ", "-", " - ", " / ", "\xa0"])
CONTEXT_WORD = re.compile(r"[^\W\d_]+")
NUMBER_GROUP = re.compile(r"[0-9]+")
SHAPE_RUNS = re.compile(r"([0-9]+)|([A-ZÀ-Þ]+)|([^\W\d_A-ZÀ-Þ]+)")

TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Señor Señora".split()
# Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """Alice Andreas Andrew Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Manuel Maria Marie Mark Mary María
    Matthew Michael Michel Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
)
STREET_TYPES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Boulevard",
    "Blvd",
    "Drive",
)
# Cue words that may precede an entity. Words in a group share their cue feature weights.
CUE_GROUPS = {
    "password": "password passwd pwd passphrase passcode passwort kennwort passe contraseña",
    "token": "token secret apikey",
    "key": "key",
    "bearer": "bearer",
    "name": "name surname firstname lastname vorname nachname nom prénom nombre",
    "called": "heiße llamo appelle",
    "greeting": "dear regards sincerely",
}
CUE_TO_GROUP = {
    word: group for group, words in CUE_GROUPS.items() for word in words.split()
}
CUES = frozenset(word.lower() for word in (*CUE_TO_GROUP, *TITLES, *GIVEN_NAMES))
COMPOUND_CUE = re.compile(r"(?:password|passwd|token|secret|apikey)$")
DIRECT_GAP = re.compile(r"\w(?: |,\s+)\Z")
COPULAS = frozenset(["is", "was", "ist", "lautet", "est", "es"])
# Non-PII words that often follow a cue: common words in prose and placeholders in code.
COMMON_WORDS = """not too a the in now also very never always wrong weak strong short long empty
    valid invalid correct incorrect unknown optional secure sent set reset kept shown hidden manager
    policy field file friend customer important necessary different case-sensitive falsch""".split()
PLACEHOLDER_WORDS = "none null true false str string required password token".split()
WORD_CLASSES = {
    **{name.lower(): "given_name" for name in GIVEN_NAMES},
    **dict.fromkeys(COMMON_WORDS, "usual"),
    **dict.fromkeys([*FUNCTION_WORDS, *PLACEHOLDER_WORDS], "stand_in"),
}
WORD_SUFFIXES = ("ed", "ing", "ly", "able", "ible", "tion", "ment", "ive", "ory", "ous")

# Formats matched against a whole segment. The model learns to weigh them along with the context.
FORMATS = {
    "email": r"[\w.%+'-]+(?:@| ?[(\[]at[)\]] ?)[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+",
    "ipv6": r"(?i)(?=.*::|(?:[^:]*:){7})[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4})+",
    "ssn": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "american_phone": r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}",
    "trunk_phone": r"(?:\(?\+|\(?0)(?:[ ()./-]{0,3}[0-9]){9,14}",
    "card_groups": r"[2-6][0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
    "access_key": ACCESS_KEY,
    "street": rf"[0-9]{{1,5}}[A-Za-z]?(?: [A-Z][a-z]+){{1,3}} (?:{'|'.join(STREET_TYPES)})"
    r"|[A-ZÄÖÜ]\w+(?:straße|strasse|weg|allee|platz|gasse) [0-9]{1,3}[a-z]?"
    r"|(?:Calle|Avenida|Plaza)(?: [A-Z]\w+){1,2} [0-9]{1,3}"
    r"|[0-9]{1,3} (?:Rue|Avenue|Boulevard)(?: [A-Z]\w+){1,2}",
}
FORMAT_PATTERNS = {name: re.compile(pattern) for name, pattern in FORMATS.items()}
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


@dataclass(frozen=True)
class CandidateRegion:
    """A run of adjacent candidate tokens, stored as (start, end) character offsets."""

    text: str
    tokens: list[tuple[int, int]]

    def segments(self) -> Iterator[Segment]:
        """Yield every segment of at most ``MAX_TOKENS`` tokens, ordered by end position."""
        contexts = {}
        for end in range(1, len(self.tokens) + 1):
            contexts[end - 1] = self._context(end - 1)
            contexts.pop(end - 1 - MAX_TOKENS, None)
            for start in sorted(contexts, reverse=True):
                yield Segment(start, end, self._features(start, end, contexts[start]))

    def characters(self, start: int, end: int) -> tuple[int, int]:
        """Convert a token range to character offsets in the text."""
        return self.tokens[start][0], self.tokens[end - 1][1]

    def _context(self, token_index: int) -> list[str]:
        """Return a token's left-context features: words, assignment flag and, last, the cue."""
        position = self.tokens[token_index][0]
        words = _words_before(self.text, position)
        left_context = self.text[max(position - CONTEXT_CHARS, 0) : position]
        assigned = ["assigned"] * left_context.rstrip(" \t\r\n\"'`").endswith(
            ("=", ":", "=>")
        )
        features = (
            [f"near={w}" for w in words] + [f"after={w}" for w in words[-1:]] + assigned
        )
        return [*features, f"cue={_cue_feature(left_context, words, bool(assigned))}"]

    def _features(self, start: int, end: int, context: list[str]) -> list[str]:
        span = self.text[slice(*self.characters(start, end))]
        shape = _word_shape(span)
        n_digits = len(extract_digits(span))
        formats = _matching_formats(span)
        if CODE_INDICATOR.search(span):
            span_type = "mixed" if "a" in shape or "A" in shape else "number"
            size = (
                min(n_digits, 20)
                if span_type == "number"
                else min(len(span).bit_length(), 6)
            )
            groups = "-".join(
                str(len(group)) for group in NUMBER_GROUP.findall(span)[:MAX_TOKENS]
            )
            runs = min(len(shape), 12)
            type_features = [
                f"groups={groups}" if span_type == "number" else f"runs={runs}"
            ]
            context_prefix = f"{span_type}:{'long' if len(span) >= 7 else 'short'}"
        else:
            words = span.split()
            span_type = context_prefix = "words" if span.istitle() else "letters"
            size = len(words)
            lexical_class = self._look(start, end)
            type_features = [
                f"{lexical_class}:{context[-1]}",
                f"{span_type}:{lexical_class}",
            ]
            formats += ["given_name"] * (words[0] in GIVEN_NAMES and len(words) > 1)
            type_features += [f"first={words[0].lower()}", f"last={words[-1].lower()}"]
        neighbours = self._neighbour(start - 1), self._neighbour(end)
        return [
            "bias",
            f"shape={shape[:16]}",
            f"{span_type}:size={size}",
            f"{span_type}:tokens={end - start}",
            f"{span_type}:left={neighbours[0]}",
            f"{span_type}:right={neighbours[1]}",
            f"formats={'+'.join(formats)}",
            *formats,
            *type_features,
            *(f"{context_prefix}:{feature}" for feature in context),
        ]

    def _look(self, start: int, end: int) -> str:
        """Return a segment's lexical class, which helps distinguish prose from literal values."""
        char_start, char_end = self.characters(start, end)
        span = self.text[char_start:char_end].lower()
        quoted = QUOTED.match(self.text, char_start - 1)
        if quoted and " " in self.text[char_end : quoted.end()]:
            return "fragment"
        if end - start > 1:
            return "quotation" if quoted else "phrase"
        if span in WORD_CLASSES:
            return WORD_CLASSES[span]
        if span.startswith(("self.", "get_")) or self.text.startswith(
            ("(", "["), char_end
        ):
            return "expression"
        return "inflected" if span.endswith(WORD_SUFFIXES) else "value"

    def _neighbour(self, token_index: int) -> str:
        if not 0 <= token_index < len(self.tokens):
            return "none"
        word = self.text[slice(*self.tokens[token_index])]
        if CODE_INDICATOR.search(word):
            return "code"
        return "title" if word in TITLES else "word" if word[0].isupper() else "none"


def find_candidate_regions(
    text: str, cues: frozenset[str] = CUES
) -> Iterator[CandidateRegion]:
    """Yield regions that may contain an entity. Capitalization alone needs two title-case words."""
    run, previous, evidence = [], "", 0
    for token, capitalized_only in _marked_tokens(text, cues):
        word = token[0]
        gap = text[run[-1][1] : token.start()] if run else ""
        is_abbreviation = (
            previous in TITLES or len(previous) == 1 and previous.isupper()
        )
        is_adjacent = gap in TOKEN_SEPARATORS or gap == ". " and is_abbreviation
        # Digit groups can repeat within an entity, but a repeated word starts a new region.
        if not is_adjacent or word == previous and word.isalpha():
            if evidence > 1:
                yield CandidateRegion(text, run)
            run, evidence = [], 0
        run.append(token.span())
        evidence += word.istitle() if capitalized_only else 2
        previous = word
    if evidence > 1:
        yield CandidateRegion(text, run)


def find_missing_cues(text: str, spans: Iterable[tuple[int, int]]) -> Iterator[str]:
    """Yield the words in and just before each span that is not a candidate under ``CUES``."""
    candidate_spans = {
        region.characters(start, end)
        for region in find_candidate_regions(text)
        for end in range(1, len(region.tokens) + 1)
        for start in range(max(end - MAX_TOKENS, 0), end)
    }
    for start, end in set(spans) - candidate_spans:
        yield from _words_before(text, start)[-1:]
        yield from CONTEXT_WORD.findall(text[start:end].lower())


def _marked_tokens(text: str, cues: frozenset[str]) -> Iterator[tuple[re.Match, bool]]:
    """Yield each candidate token and whether it qualifies only by capitalization."""
    is_assigned = bytearray(len(text))
    cue_window_end = 0
    for match in ASSIGNED.finditer(text):
        is_assigned[slice(*match.span(1))] = b"\1" * len(match[1])
    for index, token in enumerate(TOKEN.finditer(text)):
        word = token[0]
        if word.isalpha() and not word.startswith(KEY_PREFIXES):
            is_cue, is_code = word.lower() in cues, False
        else:
            is_cue = not cues.isdisjoint(CONTEXT_WORD.findall(word.lower()))
            is_code = CODE_INDICATOR.search(word)
        if index < cue_window_end and (quoted := QUOTED.match(text, token.start() - 1)):
            is_assigned[slice(*quoted.span())] = b"\1" * len(quoted[0])
        if is_cue:
            cue_window_end = index + 1 + CONTEXT_WORDS
        if is_code or index < cue_window_end or is_assigned[token.start()]:
            yield token, False
        elif word[0].isupper():
            yield token, True


def _cue_feature(left_context: str, words: list[str], is_assigned: bool) -> str:
    """Return the group of the cue ending ``left_context`` and its relation to the next token."""
    if not words:
        return "none"
    has_copula = len(words) > 1 and words[-1] in COPULAS
    word = words[-1 - has_copula]
    group = CUE_TO_GROUP.get(match[0] if (match := COMPOUND_CUE.search(word)) else word)
    if group == "key" and not {"api", "access", "secret"}.isdisjoint(words):
        group = "token"
    if group and (is_assigned or has_copula and left_context.endswith(QUOTES)):
        return f"{group}:assigned"
    if group and DIRECT_GAP.search(left_context):
        return f"{group}:{'stated' if has_copula else 'next'}"
    return "none"


def _words_before(text: str, position: int) -> list[str]:
    left_context = text[max(position - CONTEXT_CHARS, 0) : position]
    return CONTEXT_WORD.findall(left_context.lower())[-CONTEXT_WORDS:]


def _word_shape(span: str) -> str:
    """Collapse each run of digits, uppercase letters or other letters to 0, A or a."""
    return SHAPE_RUNS.sub(lambda run: "0Aa"[run.lastindex - 1], span)


def _matching_formats(span: str) -> list[str]:
    account = span.replace(" ", "")
    checks = {
        "ipv4": is_ipv4(span),
        "luhn": account.replace("-", "").isdigit() and is_card_number(span),
        "iban": IBAN.fullmatch(account) and iban_remainder(account) == 1,
    }
    matched = [
        name for name, pattern in FORMAT_PATTERNS.items() if pattern.fullmatch(span)
    ]
    return matched + [name for name, passed in checks.items() if passed]
