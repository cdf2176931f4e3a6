"""Pseudonymize PII with keyed surrogates that preserve type, gender, script and format. Uses built-in functions only.

An entity is the normalized value of its mentions: addresses and names ignore case, and numbers ignore
punctuation. Entities map one-to-one to surrogates across the whole corpus. Surrogates are generated from a keyed
hash and regenerated if they collide with another surrogate or with a real entity.
There are too few given names for that, so they are permuted by a keyed rotation within each script and gender.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.entities import (
    ALPHABETS,
    STRUCTURED_ENTITY_TYPES,
    GIVEN_NAMES,
    SURNAME,
    TITLES,
)
from playmart.llm.expressions import case_when, let
from playmart.operators.frames import union_all
from playmart.operators.joins import skew_join
from playmart.storage.scratch import ScratchTable, materialize

_ENTITY_TYPES = STRUCTURED_ENTITY_TYPES | {"surname": SURNAME}
_NUMERIC_ENTITY_TYPES = ("card", "ssn", "phone")
_ALPHANUMERIC = r"[\p{L}\d]"

# Vowel signs and accents are part of a word; the emoji variation selector (U+FE0F) is not.
_COMBINING_MARK = r"[\p{M}&&[^\x{FE0F}]]"

# A format's value space can be exhausted, so it is widened after every few collisions.
_ATTEMPTS_PER_SIZE, _MOST_ATTEMPTS = 4, 64


def replace_personal_data(
    docs: DataFrame,
    secret_key: str,
    given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in `text` and add a `replacements` array of (kind, text) in order of appearance.

    The kinds are defined in `entities`: email, ip, card, ssn, phone, secret, given and surname. A surname detected
    after a title or given name is also replaced where it appears alone in the same document.
    `given_names` maps each script and gender to two or more space-separated names.

    Keep both `secret_key` and the query plans confidential: anyone with the key can test guesses against the output,
    and plans expose a value derived from it. Rows with null text or no entities pass through unchanged, without a
    shuffle. The output does not depend on ids, so duplicate rows produce identical results.
    """
    derived_key = hmac.new(secret_key.encode(), b"surrogates", "sha256").hexdigest()
    name_mapping = _build_name_mapping(derived_key, given_names)
    has_entities = F.coalesce(
        F.col("text").rlike(_whole_word(_mention_pattern(name_mapping))), F.lit(False)
    )
    docs = docs.drop("replacements")

    split_docs = materialize(
        _split_on_mentions(docs.filter(has_entities), name_mapping)
    )
    with ExitStack() as stack:
        mentions = materialize(_parse_mentions(split_docs, name_mapping), stack)
        surrogates = _assign_surrogates(
            mentions.filter("kind <> 'given'").select("kind", "value").distinct(),
            derived_key,
            stack,
        )
        mapped_name = F.map_from_arrays(
            F.lit(list(name_mapping)), F.lit(list(name_mapping.values()))
        )[F.col("value")]
        joined = skew_join(mentions, surrogates, ["kind", "value"], "left")
        formatted = joined.withColumn(
            "surrogate", F.coalesce("surrogate", mapped_name)
        ).withColumn("written", _format_surrogate())
        sorted_edits = F.sort_array(
            F.collect_list(F.struct("position", "written", "kind"))
        ).alias("new")
        edits = materialize(formatted.groupBy("row_key").agg(sorted_edits))

    pseudonymized = _reassemble_texts(
        split_docs.drop("mentions").join(edits, "row_key")
    )
    empty_replacements = F.array().cast(pseudonymized.schema["replacements"].dataType)
    return (
        docs.filter(~has_entities)
        .withColumn("replacements", empty_replacements)
        .union(pseudonymized)
    )


def _build_name_mapping(
    key: str, given_names: Mapping[tuple[str, str], str]
) -> dict[str, str]:
    """Map each lowercase given name to the next name in its group, ordered by keyed hash."""
    name_mapping = {}
    for group in given_names.values():
        names = sorted(
            set(group.lower().split()),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        if len(names) < 2 or name_mapping.keys() & names:
            raise ValueError(
                "a group of given names needs two or more, and no name may be in two groups"
            )
        name_mapping |= dict(zip(names, names[1:] + names[:1], strict=True))
    return name_mapping


def _whole_word(pattern: str) -> str:
    return f"(?<!{_ALPHANUMERIC})(?:{pattern})(?!{_ALPHANUMERIC})"


def _given_name_pattern(name_mapping: Mapping[str, str]) -> str:
    """Build a regex for the known given names, requiring an initial capital in cased scripts."""
    names = "|".join(map(re.escape, sorted(name_mapping)))
    return rf"(?=[\p{{Lu}}\p{{Lo}}])(?<!{_COMBINING_MARK})(?iu:{names})(?!{_COMBINING_MARK})"


def _surname_pattern(name_mapping: Mapping[str, str]) -> str:
    titles = "|".join(TITLES)
    prefix = (
        rf"(?<!{_ALPHANUMERIC})(?:(?:{titles})\.?|{_given_name_pattern(name_mapping)}) "
    )
    return rf"(?=\p{{Lu}})(?<={prefix})(?!(?:{titles})(?!{_ALPHANUMERIC})){SURNAME.pattern}"


def _mention_pattern(name_mapping: Mapping[str, str]) -> str:
    return "|".join(
        [
            *(spec.pattern for spec in STRUCTURED_ENTITY_TYPES.values()),
            _given_name_pattern(name_mapping),
            _surname_pattern(name_mapping),
        ]
    )


def _split_on_mentions(docs: DataFrame, name_mapping: Mapping[str, str]) -> DataFrame:
    """Split each text into `mentions` and the surrounding `gaps`, packing the other columns into `row`."""
    detected_surnames = F.regexp_extract_all(
        "text", F.lit(_whole_word(_surname_pattern(name_mapping))), 0
    )
    surnames = F.array_join(
        F.array_append(F.array_distinct(detected_surnames), "(?!)"), "|"
    )
    prefix, suffix = _whole_word(
        _mention_pattern(name_mapping) + r"|(?=\p{Lu})(?iu:SURNAMES)"
    ).split("SURNAMES")
    pattern = F.concat(F.lit(prefix), surnames, F.lit(suffix)).alias("pattern")
    return docs.select(
        "text", pattern, F.struct("*").withField("text", F.lit("")).alias("row")
    ).select(
        F.monotonically_increasing_id().alias("row_key"),
        "row",
        F.regexp_extract_all("text", F.col("pattern"), 0).alias("mentions"),
        F.split("text", F.col("pattern")).alias("gaps"),
    )


def _parse_mentions(
    split_docs: DataFrame, name_mapping: Mapping[str, str]
) -> DataFrame:
    """Parse each mention into its `kind`, `head`, `body`, `tail` and normalized entity `value`."""
    mention, kind = F.col("mention"), F.col("kind")
    cases = [
        (mention.rlike(f"^(?:{spec.pattern})$"), name)
        for name, spec in STRUCTURED_ENTITY_TYPES.items()
    ]
    cases.append((F.lower(mention).isin(*name_mapping), "given"))
    exploded = split_docs.select(
        "row_key", F.posexplode("mentions").alias("position", "mention")
    )
    classified = exploded.withColumn("kind", case_when(cases, "surname"))

    head_cases = [
        (kind == name, F.regexp_extract(mention, f"^(?:{spec.head})", 0))
        for name, spec in _ENTITY_TYPES.items()
    ]
    tail_cases = [
        (kind == name, F.regexp_extract(mention, f"(?:{spec.tail})$", 0))
        for name, spec in _ENTITY_TYPES.items()
    ]
    with_affixes = classified.withColumns(
        {"head": case_when(head_cases, ""), "tail": case_when(tail_cases, "")}
    )
    body = F.expr(
        "substr(mention, length(head) + 1, length(mention) - length(head) - length(tail))"
    )
    value = F.when(
        kind.isin(*_NUMERIC_ENTITY_TYPES), F.regexp_replace("body", r"\D", "")
    ).otherwise(F.lower("body"))
    return (
        with_affixes.withColumn("body", body).withColumn("value", value).drop("mention")
    )


def _assign_surrogates(entities: DataFrame, key: str, stack: ExitStack) -> DataFrame:
    """Assign a unique `surrogate` to each (kind, value). If an unused candidate is shared, the smallest value gets it."""
    originals = stack.enter_context(ScratchTable(entities, size=F.count("*")))
    pending = originals.rows
    num_pending = originals.metrics["size"]
    assignments = []
    for attempt in range(_MOST_ATTEMPTS):
        inner_hash = F.sha2(
            F.concat_ws("\n", F.lit(key), "kind", "value", F.lit(attempt)), 256
        )
        seeded = pending.withColumn(
            "seed", F.sha2(F.concat(F.lit(key), inner_hash), 256)
        )
        candidates = seeded.select(
            "kind",
            "value",
            _random_surrogate(attempt // _ATTEMPTS_PER_SIZE).alias("surrogate"),
        )
        reserved = [
            originals.rows.withColumnRenamed("value", "surrogate"),
            *(df.drop("value") for df in assignments),
        ]
        grouped = union_all([candidates, *reserved]).groupBy("kind", "surrogate")
        available = grouped.agg(
            F.min("value").alias("value"),
            F.bool_and(F.isnotnull("value")).alias("free"),
        ).filter("free")
        accepted = stack.enter_context(
            ScratchTable(available.drop("free"), size=F.count("*"))
        )
        assignments.append(accepted.rows)
        num_pending -= accepted.metrics["size"]
        if not num_pending:
            return union_all(assignments)
        pending = materialize(
            pending.join(accepted.rows, ["kind", "value"], "left_anti"), stack
        )
    raise RuntimeError(f"{num_pending} entities found no free surrogate")


def _random_surrogate(extra_chars: int) -> Column:
    """Generate a pseudorandom value in the entity's format, extended by `extra_chars` characters."""
    kind, value = F.col("kind"), F.col("value")

    def random_int(index: Column, bound: Column | int) -> Column:
        return F.pmod(F.xxhash64("seed", index), bound).cast("int")

    def random_char(index: Column, alphabet: str) -> Column:
        return F.substr(F.lit(alphabet), random_int(index, len(alphabet)) + 1, F.lit(1))

    def substitute_char(char: Column, index: Column) -> Column:
        cases = [
            ((index == 0) & (kind == "card"), char),
            (
                (index == 0) & kind.isin("phone", "ssn") & (char != "0"),
                random_char(index, "2345678"),
            ),
            ((kind == "secret") & char.between("a", "f"), random_char(index, "abcdef")),
        ]
        cases += [
            (char.rlike(char_class), random_char(index, alphabet))
            for char_class, alphabet in ALPHABETS.items()
        ]
        return case_when(cases, char)

    def random_octet(digits: Column, index: Column) -> Column:
        low, high = (
            F.lit(bounds)[F.length(digits) - 1]
            for bounds in ([1, 10, 100], [10, 100, 256])
        )
        return (
            random_int(index, 256)
            if extra_chars
            else low + random_int(index, high - low)
        ).cast("string")

    padded = F.concat(value, F.repeat(F.right(value, F.lit(1)), extra_chars))
    randomized = F.array_join(F.transform(F.split(padded, ""), substitute_char), "")
    ip_address = F.array_join(F.transform(F.split(value, r"\."), random_octet), ".")
    surrogate = let(
        randomized, lambda x: F.when(kind == "card", _with_check_digit(x)).otherwise(x)
    )
    return F.when(kind == "ip", ip_address).otherwise(surrogate)


def _with_check_digit(number: Column) -> Column:
    """Replace the last digit with a valid Luhn check digit."""
    payload = F.left(number, F.length(number) - 1)
    weighted = F.transform(
        F.split(F.reverse(payload), ""),
        lambda digit, index: digit.cast("int") * (2 - index % 2),
    )
    total = F.aggregate(
        weighted, F.lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
    )
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _format_surrogate() -> Column:
    """Format the surrogate with the original mention's punctuation and capitalization."""
    body = F.col("body")
    surrogate = F.col("surrogate")

    def apply_format(surrogate_chars: Column) -> Column:
        def merge(acc: Column, char: Column) -> Column:
            is_alnum = char.rlike(_ALPHANUMERIC)
            next_char = F.substr(surrogate_chars, acc["used"] + 1, F.lit(1))
            output_char = case_when(
                [(char.rlike(r"\p{Lu}"), F.upper(next_char)), (is_alnum, next_char)],
                char,
            )
            num_consumed = acc["used"] + is_alnum.cast("int")
            return F.struct(
                F.concat(acc["text"], output_char).alias("text"),
                num_consumed.alias("used"),
            )

        def finish(acc: Column) -> Column:
            return F.concat(acc["text"], F.substr(surrogate_chars, acc["used"] + 1))

        return F.aggregate(
            F.split(body, ""),
            F.struct(F.lit("").alias("text"), F.lit(0).alias("used")),
            merge,
            finish,
        )

    given_name = F.when(body == F.upper(body), F.upper(surrogate)).otherwise(
        F.initcap(surrogate)
    )
    formatted = let(
        F.regexp_replace(surrogate, f"[^{_ALPHANUMERIC}]", ""), apply_format
    )
    new_body = case_when(
        [(F.col("kind") == "given", given_name), (F.col("kind") == "ip", surrogate)],
        formatted,
    )
    return F.concat("head", new_body, "tail")


def _reassemble_texts(split_docs: DataFrame) -> DataFrame:
    """Restore the original columns, rebuilding each text by interleaving its `gaps` and `new` mentions."""
    text = F.array_join(
        F.zip_with(
            "gaps", "new.written", lambda gap, mention: F.concat_ws("", gap, mention)
        ),
        "",
    )
    replacements = F.transform(
        "new",
        lambda edit: F.struct(
            edit["kind"].alias("kind"), edit["written"].alias("text")
        ),
    )
    rebuilt = split_docs.select(
        F.col("row").withField("text", text).alias("row"),
        replacements.alias("replacements"),
    )
    return rebuilt.select("row.*", "replacements")
