"""Synthetic annotated lines for training the PII model when no labeled data is available.

Entities and hard negatives are generated from templates and mixed with random words and punctuation. In a template,
``#`` is a digit, ``%`` a digit from 2 to 9, ``~`` a word, ``^`` a capitalized word, ``&`` an integer up to 255,
``*`` a hexadecimal digit and ``?`` an uppercase letter; ``{a|b}`` picks one alternative. No real personal data is used.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.llm.pii_features import KEYWORDS
from skytally.llm.pii_patterns import Span, extract_digits, iban_remainder, luhn_sum

DEFAULT_EXAMPLE_COUNT = 6000

_TLD_TEMPLATE = "{com|org|net|edu|io|fr|de|~}"
_ENTITY_TEMPLATES = {
    "email": (
        "{~|~.~|~.##|~##|~_~|~-~|~+~|^.^|????.##}@{~|~#|~.~|~#.~|~-~|????#.?????}."
        + _TLD_TEMPLATE,
        "{~|~.~|~##}{ [at] |[at]| (at) |(at)| @ }{~|~#}{.| [dot] |[dot]| (dot) |(dot)}"
        + _TLD_TEMPLATE,
        "{~|~ dot ~|~##} at {~|~ dot ~} dot {com|org|net|edu|io}",
    ),
    "ip": (
        "&.&.&.&",
        "&.&.&.&",
        "2***:****:****:****:****:****:****:****",
        "{2001:db8|fe80|2***:****}::{#|***#|***#:****}",
    ),
    "card": (
        "%###############",
        "%### #### #### ####",
        "%###-####-####-####",
        "3### ###### #####",
        "3##############",
    ),
    "phone": (
        "{+1 |+1 |1 |||}(%##){ | |}%##-####",
        "{+1-|1-||}%##-%##-####",
        "{%##.%##.####|+1 %## %## ####}",
        "+%# {## #### ####|### ######|# ## ## ## ##|(0)## ########|### ### ###}",
        "{+%##########|+%###########|0## #### ####|0# ## ## ## ##|0#### ######}",
    ),
    "ssn": ("%##-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB## ???? #### #### #### ##",
        "ES######################",
        "NL##????##########",
    ),
    "address": (
        "{%|%#|%##|%###} {^|^|^ ^|%th} {Street|St|Avenue|Ave|Road|Rd|Boulevard|Lane|Drive|Way}",
    ),
    "name": ("{Mr|Mrs|Ms|Dr|Prof}{.|.|} {^|^ ^|^ ^|?. ^|^ ^-^}",),
}
_ENTITY_PREFIX_TEMPLATES = {
    "phone": "{Tel.|phone:|call|Fax:|mobile}",
    "card": "{card|Visa|card no.}",
    "ssn": "SSN{:|}",
    "iban": "IBAN{:|}",
}
_HARD_NEGATIVE_TEMPLATES = (
    "{version |Version |v|section |??-?? |}{#|#.#|#.#|#.#.#|#.##.#}",
    "{#|%#|%##|19##|20##|%####|%######|%#########|%#############################}",
    "{20##-0#-1#|1#/0#/20##|1#.0#.20##|^ 1#, 20##|1# ^ 20##|19##-20##}",
    "{1#:3#|0#:2#:4#|20##-0#-2# 1#:0#:5#}",
    "{$%#.##|%,###|%,###,###.##|%## ###|+%.#|-%#|%.######}",
    "{# # # #|%# %# %# %# %#|%## %## %##|20## 20## 20## 20##|(%#)|[%]|%#-%#|%##-%##|(20##) %##-%##}",
    "{3##.&.&.&|&.9##.&.&|&.&.&.4##|&.&.&|#.#.#.#.#.#}",
    "{ISBN 978-#-###-#####-#|order ###-#######-#######|invoice %###-####|serial ??##-####}",
    '{commit |token = "|password=|}{********|******************|****************************************}',
    "{????#???##??????#???|?#|??##|~#|~_#|%#~}",
    "{@~|~ @ %#|@^|at ~|dot|the dot ~|~.~|~.com|%# ^|%## ^ ^|%# ~}",
)
_PUNCTUATION_MARKS = (
    ",",
    ".",
    ".",
    ",",
    ";",
    ":",
    "!",
    "?",
    "!!",
    "...",
    " |",
    " -",
    "***",
    "###",
    "$$$",
    "%%%",
    "&&&",
    '"',
    ")",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = DEFAULT_EXAMPLE_COUNT, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``. The output depends only on ``count`` and ``seed``."""
    schema = StructType.fromDDL(
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    generate_synthetic_line(Random(f"{seed}:{row_id}"))
                    for row_id in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch([texts, spans], arrow_schema)

    return spark.range(count).mapInArrow(generate_batches, schema)


def generate_synthetic_line(rng: Random) -> tuple[str, list[Span]]:
    """Return a line containing up to three entities or hard negatives, along with its entity spans."""
    text, spans = _random_filler(rng), []
    for _ in range(rng.randint(1, 3)):
        if rng.random() < 0.5:
            text += _expand_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
        else:
            kind = rng.choices(
                list(_ENTITY_TEMPLATES),
                [1 + len(templates) for templates in _ENTITY_TEMPLATES.values()],
            )[0]
            if kind in _ENTITY_PREFIX_TEMPLATES and rng.random() < 0.25:
                text += _expand_template(_ENTITY_PREFIX_TEMPLATES[kind], rng) + " "
            text += rng.choice(("", "", "", "", "", "", "", "(", '"', "<"))
            raw_entity = _expand_template(rng.choice(_ENTITY_TEMPLATES[kind]), rng)
            valid_entity = _with_checksum(kind, raw_entity)
            # Numbers with an invalid checksum are the hardest negatives.
            entity = raw_entity if rng.random() < 0.3 else valid_entity
            if entity == valid_entity:
                spans.append(Span(kind, len(text), len(text) + len(entity)))
            text += entity
        text += _random_punctuation(rng) + " " + _random_filler(rng)
    return text.rstrip(), spans


def _expand_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits[2:]),
        "~": lambda: _random_word(rng),
        "^": lambda: _random_word(rng).title(),
        "&": lambda: str(rng.randrange(rng.choice((10, 256, 256, 256)))),
        "*": lambda: rng.choice(string.hexdigits[:16]),
        "?": lambda: rng.choice(string.ascii_uppercase),
    }
    resolved_template = re.sub(
        r"\{(.*?)}", lambda match: rng.choice(match[1].split("|")), template
    )
    return "".join(
        generators[char]() if char in generators else char for char in resolved_template
    )


def _with_checksum(kind: str, text: str) -> str:
    if kind == "card":
        return text[:-1] + str(-luhn_sum(extract_digits(text[:-1]) + "0") % 10)
    if kind == "iban":
        return f"{text[:2]}{98 - iban_remainder(text[:2] + '00' + text[4:].replace(' ', '')):02}{text[4:]}"
    return text


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def _random_punctuation(rng: Random) -> str:
    return rng.choice(_PUNCTUATION_MARKS) if rng.random() < 0.3 else ""


def _random_filler(rng: Random) -> str:
    words = []
    for _ in range(rng.choice((0, 1, 2, 2, 3))):
        word = (
            rng.choice(rng.choice(list(KEYWORDS.values())).split())
            if rng.random() < 0.1
            else _random_word(rng)
        )
        words.append(
            rng.choices((word, word.title(), word.upper()), (16, 3, 1))[0]
            + _random_punctuation(rng)
            + " "
        )
    return "".join(words)
