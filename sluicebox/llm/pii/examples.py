"""Synthetic training sentences for the default model. All values are randomly generated.

They mix entities, with and without a cue phrase, and hard negatives that only resemble PII.
"""

import re
import string
from collections.abc import Iterator
from random import Random

from sluicebox.llm.pii.patterns import (
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)
from sluicebox.llm.pii.segments import (
    GIVEN_NAMES,
    PLACEHOLDER_WORDS,
    STREET_TYPES,
    TITLES,
    COMMON_WORDS,
    WORD_SUFFIXES,
)
from sluicebox.llm.prose import FUNCTION_WORDS, generate_word, generate_words

# In a template, {d4} expands to four random digits, and likewise for the other alphabets.
ALPHABETS = {
    "d": string.digits,
    "n": "2345678",
    "h": string.digits + "abcdef",
    "f": "abcdef",
    "l": string.ascii_lowercase,
    "a": string.ascii_letters,
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + "234567",
    "x": string.ascii_letters + string.digits,
}
PLACEHOLDER = re.compile(r"\{([a-z]+)([0-9]*)\}")

# Each entry is (entity kind or None for hard negatives, value templates, prefix phrases).
VALUE_TEMPLATES = [
    (
        "email",
        "{word}@{word}.com|{word}.{d2}@{word}{d1}.{word}.org|{given}.{name}@{word}.de"
        "|{word}+{word}@{word}-{word}.net|{word} [at] {word} [dot] com|{word}(at){word}.org",
        "||mail: |write to |Contact |<|E-Mail ",
    ),
    (
        "ip",
        "{byte}.{byte}.{byte}.{byte}|10.{byte}.{byte}.{byte}|2001:db8::{h4}:{h3}|fe80::{d1}{h3}"
        "|2{d3}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}|fd{f2}:{f4}::{f4}",
        "|||IP |from |host=|Server ",
    ),
    (
        "card",
        "4{d15}|5{d15}|37{d13}|4{d3} {d4} {d4} {d4}|5{d3}-{d4}-{d4}-{d4}|37{d2} {d6} {d5}",
        "|||card |Visa |card number: |paid with ",
    ),
    (
        "phone",
        "+1 ({d3}) {d3}-{d4}|({n3}) {d3}-{d4}|{n3}-{d3}-{d4}|{n3}.{d3}.{d4}|1-{n3}-{d3}-{d4}"
        "|+44 {n2} {d4} {d4}|+49 {n2} {d8}|+33 {n1} {d2} {d2} {d2} {d2}|+{n2}{d9}"
        "|0{n1} {d2} {d2} {d2} {d2}|0{n2} {d4} {d4}|0{n3} / {d7}|00{n2} {d3} {d6}",
        "|||call |Tel: |phone ",
    ),
    (
        "phone",
        "{n3} {d3} {d4}|{n3}-{d4}|{n10}|{n3} {d3} {d3}|0{n2} {d7}",
        "call me at |call |Tel. |Phone: |phone is |mobile |Fax |Telefon |téléphone |teléfono ",
    ),
    (
        "ssn",
        "{d1}{n2}-{n2}-{d4}|1{d2}-{n2}-{d4}",
        "||SSN |ssn: |social security number ",
    ),
    ("ssn", "{n9}|{n3} {d2} {d4}", "SSN |ssn: |social security number "),
    (
        "iban",
        "DE{d20}|GB{d2}{u4}{d14}|FR{d25}|ES{d22}|NL{d2}{u4}{d10}",
        "||IBAN |IBAN: |account ",
    ),
    (
        "secret",
        "AKIA{k16}|ASIA{u16}|ghp_{x36}|ghp_{a36}|sk-{x32}|sk_live_{x24}|sk_live_{a24}|AIza{x35}"
        "|xoxb-{d11}-{x24}|glpat-{a20}|eyJ{x17}.{x40}.{x27}",
        '|||key |KEY="|use ',
    ),
    (
        "secret",
        "{h40}|{h32}|{h18}|{x12}|{x24}|{name}{d4}!{x3}|{word}{word}pw{d3}",
        'password=|Password: |password is |passwd: |token = "|token=|api_key = "|API key: |secret: '
        "|client_secret=|Bearer |Passwort: |mot de passe : |contraseña: |apikey=|pwd=",
    ),
    (
        "secret",
        "{l5}|{l8}|{l12}|{word}{l4}|{l5}{ending}|{name}{name}|{plain}|{u10}|{a12}|{l5}-{l5}-{l6}"
        "|{usual}|{informal}",
        'password=|Password: |passwd: |pwd=|DB_PASSWORD=|"password": "|password = "|Passwort: '
        "|mot de passe : |contraseña: |secret: |client_secret=",
    ),
    (
        "secret",
        "{l9}|{l12}|{l16}|{l24}|{a16}|{a32}|{u20}|{f32}|{plain}{plain}|{l7}_{l5}",
        'password is |password is |Passwort ist |token = "|token=|api_key=|API key: |Bearer ',
    ),
    (
        "secret",
        "{l7} {l5}|{l4} {word} {l6}|{l7} {l5} {word} {l6}|{plain} {l3} {word} {l4} {l6}",
        'password = "|passphrase: "|password is "|secret="',
    ),
    (
        "name",
        "{given} {name}|{given} {name}|{given} {u1}. {name}|{given} {given} {name}",
        "||by ",
    ),
    (
        "name",
        "{name}|{name}|{name} {name}|{given} {name}",
        "{title} |Mr. |Mrs. |Ms. |Dr. |Prof. ",
    ),
    (
        "name",
        "{name} {name}",
        "my name is |Name: |Dear |Sincerely, |Regards, |ich heiße |llamo ",
    ),
    (
        "name",
        "{given}|{informal}|{name}|{name}",
        "my name is |My name is |mein Name ist |Name: |Dear |Regards, |ich heiße |me llamo ",
    ),
    (
        "address",
        "{n3} {plain} {street}|{n2} {plain} {plain} {street}|{n4} {plain} {street}"
        "|{name}straße {n2}|{name}weg {n1}a|Calle {plain} {n2}|{n2} Rue {plain}",
        "||lives at |Address: ",
    ),
    (
        None,
        "{d1}|{n2}|{n3}|19{d2}|20{d2}|{n5}|{n2}.{d2}|{n1},{d3},{d3}|{n1}.{d6}|{n2}:{d2}|{n3} {d3}"
        "|20{d2}-0{n1}-1{d1}|1{d1}/0{n1}/20{d2}|1{d1}.0{n1}.19{d2}|19{d2}-20{d2}|1{d1}:{d2}:{d2}"
        "|{n1} {name} 20{d2}|{n2} {n2} {n2} {n2} {n2}|{n1} {n3} {n2} {n4}|{n2}th|{name} {n2}"
        "|19{d2} 19{d2} 20{d2} 20{d2}|{n3} {n3} {n3}|{n7}|{n10}|{word}{d2}|{u1}{d1}|@{word}|+{n2}",
        "||||in |page |Chapter |total: |x = |$|on |at |about |number ",
    ),
    (
        None,
        "{n1}.{d1}|{n1}.{d1}.{d2}|v{n1}.{d1}|{n1}.{d1}.{d1}.{d2}.{d1}|9{d2}.{n3}.{d1}.{d2}"
        "|978-{d1}-{d2}-{d6}-{d1}|{n9}|{n16}|{d13}|4{d15}|{n4} {d4} {d4} {d4}|{u3}-{d6}|{n2}-{d7}"
        "|{h7}|{d1}{h39}|{d1}{h31}|{h8}-{h4}-4{h3}-a{h3}-{h12}|{word}.com/{word}/{d6}|{x11}{d1}",
        "|||version |order |order number |ISBN |commit |id=|checksum: |invoice |serial |https://",
    ),
    (
        None,
        "{name} {name}|{name} {name} {name}|{common} {name}|{name} {common}|{common} {common}"
        "|{u3} {name} {name} {name}|{u2} {u2}-{u2} {n1}.0|{u1}. {name}|{name} {street}",
        "||||the |by |from |in |is |to |with ",
    ),
    (
        None,
        "{usual}|{word}{ending}",
        "password |password is |the password was |token |token is |secret |the secret is |key "
        "|the key is |name |name is |dear |regards |bearer |Passwort ist |mot de passe ",
    ),
    (
        None,
        "{word}|{word}|{usual}|{name}|{common}|{l8}|{l12}|{word}_{word}|{word} {word}|{name}{name}"
        "|{word}.{word}|{u4}|{f3}::{f3}",
        '{word}=|{word} = |{word}: |{name}: |{word} = "|Note: |type=|key=|https://|the key '
        "|secret ",
    ),
    (
        None,
        "None|False|{common}|{standin}|{standin}|{standin}|self.{word}|get_{word}",
        "password=|password: |token = |secret: |api_key=|name=|name: ",
    ),
]
HARD_NEGATIVE_WEIGHT = 4


def generate_labelled_sentences(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences containing one or two generated values, along with their PII spans."""
    rng = Random(seed)
    weights = [1 if kind else HARD_NEGATIVE_WEIGHT for kind, _, _ in VALUE_TEMPLATES]
    for _ in range(count):
        text, spans = "", []
        for kind, templates, prefixes in rng.choices(
            VALUE_TEMPLATES, weights, k=rng.choice([1, 1, 2])
        ):
            filler = generate_words(rng, 0 if kind not in (None, "name") else 1, 4)
            text += (filler if text else filler.capitalize()) + " " * bool(filler)
            text += _fill_template(rng.choice(prefixes.split("|")), rng)
            template = rng.choice(templates.split("|"))
            value = _with_check_digits(kind, _fill_template(template, rng), rng)
            spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
            closing_quote = '"' if text.endswith('"') else ""
            text += value + closing_quote + rng.choice([" ", " ", ", ", ". "])
        suffix = generate_words(rng, 0, 3)
        should_capitalize = kind not in ("name", "address") and rng.random() < 0.2
        yield text + (suffix.capitalize() if should_capitalize else suffix), spans


def _fill_template(template: str, rng: Random) -> str:
    def generate_name() -> str:
        return generate_word(rng).capitalize() + rng.choice("nrst")

    generators = {
        "word": lambda: generate_word(rng),
        "name": generate_name,
        "plain": lambda: "".join(rng.choices(string.ascii_lowercase, k=6)).capitalize(),
        "common": lambda: rng.choice(FUNCTION_WORDS).capitalize(),
        "usual": lambda: rng.choice(COMMON_WORDS),
        "standin": lambda: rng.choice(PLACEHOLDER_WORDS),
        "ending": lambda: rng.choice(WORD_SUFFIXES),
        "given": lambda: rng.choice(sorted(GIVEN_NAMES)),
        "informal": lambda: rng.choice(sorted(GIVEN_NAMES)).lower(),
        "title": lambda: rng.choice(TITLES),
        "street": lambda: rng.choice(STREET_TYPES),
        "byte": lambda: str(rng.randrange(256)),
    }

    def expand_placeholder(placeholder: re.Match) -> str:
        key, length = placeholder.groups()
        return (
            "".join(rng.choices(ALPHABETS[key], k=int(length)))
            if length
            else generators[key]()
        )

    return PLACEHOLDER.sub(expand_placeholder, template)


def _with_check_digits(kind: str | None, value: str, rng: Random) -> str:
    """Set valid check digits on cards and IBANs, and invalid ones on long numeric negatives."""
    if kind == "iban":
        checksum = 98 - iban_remainder(f"{value[:2]}00{value[4:]}")
        account = f"{value[:2]}{checksum:02d}{value[4:]}"
        return rng.choice(["", " "]).join(re.findall(".{1,4}", account))
    if (
        kind == "card"
        or kind is None
        and len(extract_digits(value)) > 11
        and value[-1].isdigit()
    ):
        checksum = -luhn_remainder(extract_digits(value)[:-1] + "0") + (kind is None)
        return value[:-1] + str(checksum % 10)
    return value
