"""A small synthetic training set for the PII tagger, for use when no labelled data is available.

All names, numbers and addresses are fictitious. Mentions are surrounded by random filler words so that the tagger
learns word shapes and cue words rather than the vocabulary of one language.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Value formats for each slot. # is a digit, N an integer below 256, ^ an uppercase letter, w a word, W a capitalised
# word and G a given name.
_VALUE_TEMPLATES = {
    "email": [
        "w@w.com",
        "w.w@w.org",
        "w.##@w#.w.com",
        "W_w#@w-w.co.uk",
        "w [at] w [dot] com",
        "w(at)w.net",
    ],
    "ip": ["N.N.N.N"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "^^####################",
        "^^## #### #### #### #### ##",
        "^^##^^^^##############",
    ],
    "birth_date": ["##/##/19##", "19##-##-##", "##.##.19##", "## W 19##"],
    "address": [
        "## W Street",
        "### W Avenue",
        "# W Road",
        "#### W W Drive",
        "## W Lane",
        "### W St",
    ],
    "name": ["G W", "G W", "G ^. W"],
    "introduced_name": ["W W", "G W"],
    "surname": ["W"],
    "date": ["##/##/20##", "19##-##-##", "##.##.19##", "## W 20##"],
    "other": [
        *"# ## ### #### ######## #.# #.#.# ##.## #,### $##.## ##% ##:## ####-#### v#.## w#w##w# w#w###w##w#w".split(),
        *"^^-^^ ^^^^#^^^^##^^^^^^^^^ ^^^^^^^^^^##^^^^^^#^ w.w w.com https://w.w.org/w/### @w = | &".split(),
        *[
            'w = "w##w#w###w"',
            "W W",
            "W W W",
            "W W W W,",
            "W #.#.",
            "w #.",
            "## w",
            "### W",
            "#### ####",
            "## ## ##",
        ],
    ],
}
_SLOT_LABELS = {
    "introduced_name": "name",
    "surname": "name",
    "date": None,
    "other": None,
}

# Without list examples, the tagger learns that words adjacent to a value are never PII.
_LIST_SLOTS = [
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "address",
    "name",
    "name",
    "other",
    "other",
]
_SEPARATORS = [", ", "; ", " ", "\n", " and ", " or "]
_SENTENCES_PER_LIST = 8

# Cue phrases that can immediately precede a mention.
_CUES = {
    "email": ["", "", "mail", "Email:", "write to"],
    "ip": ["", "", "from", "IP:", "host"],
    "card": ["", "", "card", "Card number:"],
    "phone": ["", "", "call", "Phone:", "Tel."],
    "national_id": ["", "SSN", "social security number"],
    "iban": ["", "IBAN", "account"],
    "birth_date": ["born on", "born", "DOB:", "date of birth:", "Birthday:"],
    "address": ["", "lives at", "Address:", "ship to"],
    "name": ["", "by", "with", "and", "Contact"],
    "introduced_name": [
        "my name is",
        "My name is",
        "Name:",
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Sincerely,",
    ],
    "surname": ["Mr.", "Mrs.", "Ms.", "Dr.", "Prof."],
    "date": ["", "on", "published on", "Date:", "since"],
    "other": [
        "",
        "",
        "",
        "the",
        "is",
        "by",
        "with",
        "and",
        "at",
        "to",
        "on",
        "version",
        "page",
        "number",
        "from",
    ],
}

# Common given names and function words.
_GIVEN_NAMES = """Alice Anna Carlos David Elena Emma Fatima Hans James Jane Jean John Kenji Laura Linda Maria Mary
    Michael Mohammed Olga Paul Peter Priya Robert Sarah Sophie Thomas William""".split()
_FUNCTION_WORDS = (
    """the of and to in a is that it was for on with as by at this from be are
    der die und le la de el""".split()
)

_EXAMPLE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
        ),
    }
)


def generate_example_sentences(
    spark: SparkSession, n_sentences: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``n_sentences`` labelled sentences, plus additional examples containing lists of values.

    Each row has ``text`` and its PII ``spans`` (``start``, ``end``, ``kind``).
    """
    rng = random.Random(seed)
    slots = rng.choices(
        [
            *_VALUE_TEMPLATES,
            "name",
            "name",
            "introduced_name",
            *["other"] * 6,
            *[None] * 5,
        ],
        k=n_sentences,
    )
    rows = [
        _generate_sentence(rng, slot) if slot else _generate_negative_sentence(rng)
        for slot in slots
    ]
    rows += [
        _generate_list_sentence(rng, slot)
        for slot in rng.choices(_LIST_SLOTS, k=n_sentences // _SENTENCES_PER_LIST)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _EXAMPLE_SCHEMA))


def _generate_negative_sentence(rng: random.Random) -> dict:
    """Generate a hard negative with words that resemble mentions: capitalised, sentence-final or repeated as in spam."""
    word = rng.choice(
        [
            rng.choice(_FUNCTION_WORDS),
            _generate_word(rng),
            rng.choice(string.ascii_lowercase),
            "a",
            "st",
            "at",
        ]
    )
    word = rng.choice(
        [word, word.capitalize(), word.capitalize(), word.upper()]
    ) + rng.choice(["", "", ".", ",", "!!"])
    words = [
        *_generate_filler(rng),
        *[word] * rng.choice([1, 1, 2, 8]),
        _generate_word(rng).capitalize(),
        *_generate_filler(rng),
    ]
    return {"text": " ".join(words), "spans": []}


def _generate_sentence(rng: random.Random, slot: str) -> dict:
    prefix = "".join(
        f"{word} " for word in [*_generate_filler(rng), rng.choice(_CUES[slot])] if word
    )
    value = "".join(
        _expand_symbol(rng, symbol) for symbol in rng.choice(_VALUE_TEMPLATES[slot])
    )
    punctuation = rng.choice(["", "", "", "", ",", ".", "!!", ")"])
    suffix = " ".join(_generate_filler(rng))
    # A capitalised word directly after a name would look like part of the name.
    text = f"{prefix}{value}{punctuation} {suffix.lower() if 'name' in slot and not punctuation else suffix}"
    kind = _SLOT_LABELS.get(slot, slot)
    return {
        "text": text,
        "spans": (
            [{"start": len(prefix), "end": len(prefix + value), "kind": kind}]
            if kind
            else []
        ),
    }


def _generate_list_sentence(rng: random.Random, slot: str) -> dict:
    """Generate a sentence listing several values from the same template, with one span per PII value."""
    text = "".join(
        f"{word} " for word in [*_generate_filler(rng), rng.choice(_CUES[slot])] if word
    )
    template = rng.choice(_VALUE_TEMPLATES[slot])
    separator = rng.choice(_SEPARATORS)
    spans = []
    for i in range(rng.randint(2, 5)):
        value = "".join(_expand_symbol(rng, symbol) for symbol in template)
        text += separator + value if i else value
        spans.append({"start": len(text) - len(value), "end": len(text), "kind": slot})
    suffix = rng.choice(
        [
            "",
            f". {' '.join(_generate_filler(rng))}",
            f" {' '.join(_generate_filler(rng)).lower()}",
        ]
    )
    return {
        "text": text + suffix,
        "spans": spans if _SLOT_LABELS.get(slot, slot) else [],
    }


def _expand_symbol(rng: random.Random, symbol: str) -> str:
    match symbol:
        case "#":
            return rng.choice(string.digits)
        case "N":
            return str(rng.randrange(256))
        case "^":
            return rng.choice(string.ascii_uppercase)
        case "w":
            return _generate_word(rng)
        case "W":
            return _generate_word(rng).capitalize()
        case "G":
            return rng.choice(_GIVEN_NAMES)
    return symbol


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 12)))


def _generate_filler(rng: random.Random) -> list[str]:
    words = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else _generate_word(rng)
        for _ in range(rng.randint(0, 4))
    ]
    casings = rng.choices(
        [str.lower, str.capitalize, str.upper], [14, 5, 1], k=len(words)
    )
    suffixes = rng.choices(["", ",", ".", "!!", " |"], [28, 4, 6, 1, 1], k=len(words))
    return [
        casing(word) + suffix for word, casing, suffix in zip(words, casings, suffixes)
    ]
