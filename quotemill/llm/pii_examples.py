"""Synthetic labelled sentences for training the PII detector when no hand-labelled data is available.

Template placeholders: `#` is any digit, `%` a digit from 2 to 9, `^` a number up to 255, `*` a hexadecimal
group, `~` a word and `!` the Luhn check digit. No values are taken from real personal data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    lower,
    pmod,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from quotemill.functions.binding import let
from quotemill.llm.pii_formats import luhn_remainder

_NON_PII = "harmless"
# Templates whose kind can be identified from the value alone.
_VALUE_TEMPLATES = {
    "email": "~ [at] ~ [dot] com|~.~(at)~.org|~ at ~ dot net|~é@~.fr|~ @ ~.com|~##[at]~.~.de|~ AT ~ DOT edu|~@~[.]io",
    "ip": "^[.]^[.]^[.]^|^.^.^[.]^|^ dot ^ dot ^ dot ^|2001:*:*:*:*:*:*:*|fe80::*:*:*:*|2001:db8::*|2a0#:*:*::*",
    "card": "4##############!|5##############!|37############!|34## ###### ####!|4###.####.####.###!|"
    "5### #### #### ###!|4###-####-####-###!",
    "phone": "(%##) %##-####|%##-%##-####|%##.%##.####|1-8##-%##-####|+1 (%##) %##-####|0% ## ## ## ##|"
    "0%# #### ####|0%##/%######|0%### ######|00%# %## #######|+%# %#/%#######",
    _NON_PII: "20##-0%-1#|1#.0%.19##|0%/1#/20##|20##-1#-0% 1#:##|1#:##:##|##:##:##:##:##:##|978-#-###-#####-#|"
    "%.###.###|% ### ###|%#.######|19##-20##|#.#.%##%.#|%##.%##.3##.9##|~ at ~.~|~ at ~.com|## ## ## ##|"
    "# # # # # # # #|19## 19## 20## 20##|1############|%#####-##|####-####-####|std::add|%##### %#####",
}
# Templates that need a context prefix to determine their kind. Without one, they are labelled non-PII.
_AMBIGUOUS_TEMPLATES = {
    "email": "~ at ~.com",
    "card": "4###########!|4###############",
    "phone": "%##%######|%##-####|%## ### ###|%## %## ####",
}
_CONTEXT_PREFIXES = {
    "email": "e-mail: |mail me: |contact |write to |courriel : |correo ",
    "ip": "IP |host |from the server |client address: |IPv6 ",
    "card": "card |Visa |card number: |paid with |Kreditkarte |carte |tarjeta ",
    "phone": "phone: |Tel. |call me on |fax |mobile |Telefon |téléphone : |call ",
    _NON_PII: "order |invoice no. |ISBN |serial |tracking code |version |build |ref. |id=|SKU |total $|part |/",
}
_CONTEXT_SUFFIXES = " ~ ~|. ~|, ~ ~||\n~|) ~"
_NON_PII_SUFFIXES = " ~ ~|. ~|, ~ ~|| USD| bytes| people|/~|_~| ~"


def _random_int(count: int, *salts: Column | str) -> Column:
    salt_columns = (lit(salt) for salt in salts)
    return pmod(xxhash64("id", *salt_columns), lit(count)).cast("int")


def _random_choice(choices: Column, salt: str) -> Column:
    return let(
        split(choices, r"\|"),
        lambda options: options[_random_int(1 << 30, salt) % size(options)],
    )


def _lookup_by_kind(mapping: dict[str, str], kind: Column) -> Column:
    return create_map(*(lit(text) for entry in mapping.items() for text in entry))[kind]


def _fill_template(template: Column, salt: str) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        number = _random_int(1 << 30, salt, index)
        word = translate(
            substring(number.cast("string"), 2, 3 + number % 5),
            "0123456789",
            "aeiorstnlm",
        )
        replacements = {
            "#": number % 10,
            "%": 2 + number % 8,
            "^": number % 256,
            "*": F.hex(number % 65536),
            "~": word,
        }
        return coalesce(
            *(
                when(char == key, lower(value.cast("string")))
                for key, value in replacements.items()
            ),
            char,
        )

    def fill_check_digit(text: Column) -> Column:
        check_digit = (10 - luhn_remainder(translate(text, "!", "0"))) % 10
        return replace(text, lit("!"), check_digit.cast("string"))

    return let(
        array_join(transform(split(template, ""), fill_placeholder), ""),
        fill_check_digit,
    )


def _span(kind_col: str, preceding_cols: Sequence[str], value_col: str) -> Column:
    start = length(concat(*preceding_cols))
    return struct(
        col(kind_col).alias("kind"),
        start.alias("start"),
        (start + length(value_col)).alias("end"),
    )


def generate_synthetic_examples(
    spark: SparkSession, count: int = 12_000, first: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and ground-truth `spans`, starting at id `first`. Some contain two values."""
    kinds = lit("|".join([*_VALUE_TEMPLATES, _NON_PII, _NON_PII]))
    kind = col("kind")
    has_prefix = _random_int(2, "cued") == 0
    is_ambiguous = _random_int(4, "ambiguous") == 0
    sampled_kinds = spark.range(first, first + count).select(
        "id",
        _random_choice(kinds, "kind").alias("kind"),
        when(_random_int(5, "two") == 0, _random_choice(kinds, "next")).alias("next"),
    )
    ambiguous_templates = _lookup_by_kind(
        {
            **_AMBIGUOUS_TEMPLATES,
            _NON_PII: "|".join(_AMBIGUOUS_TEMPLATES.values()).replace("!", "#"),
        },
        kind,
    )
    templates = coalesce(
        when(is_ambiguous & (has_prefix | (kind == _NON_PII)), ambiguous_templates),
        _lookup_by_kind(_VALUE_TEMPLATES, kind),
    )
    suffixes = when(coalesce("next", "kind") == _NON_PII, _NON_PII_SUFFIXES).otherwise(
        _CONTEXT_SUFFIXES
    )
    choices = {
        "opening": lit("|~ |~ ~ ~ ~ |~. ~, |~\n"),
        "cue": when(has_prefix, _lookup_by_kind(_CONTEXT_PREFIXES, kind)),
        "value": templates,
        "gap": when(col("next").isNotNull(), " | |, | ~ "),
        "next_value": _lookup_by_kind(_VALUE_TEMPLATES, col("next")),
        "ending": suffixes,
    }
    sentence_parts = sampled_kinds.withColumns(
        {
            n: _fill_template(_random_choice(coalesce(c, lit("")), n), n)
            for n, c in choices.items()
        }
    )
    spans = array(
        _span("kind", ["opening", "cue"], "value"),
        _span("next", list(choices)[:4], "next_value"),
    )
    pii_spans = F.filter(spans, lambda span: span["kind"] != _NON_PII)
    return sentence_parts.select(
        concat(*choices).alias("text"), pii_spans.alias("spans")
    )
