"""Replace PII and secrets with realistic surrogates, using only DataFrame operations.

Unlike masking, surrogates keep the text useful for model training. A surrogate preserves the kind,
format, script and, for names, the gender of the original. Each entity maps to one surrogate across
the corpus, regardless of spacing or case. No two entities share a surrogate, and no surrogate
matches a real entity in the corpus.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from eventweir.functions.columns import alias_columns
from eventweir.llm.other_columns import PassthroughColumns
from eventweir.llm.pii_entities import (
    GENDERED_TITLES,
    parse_mentions,
    has_entities,
    build_mention_pattern,
    extract_person_names,
    extract_titled_given_names,
)
from eventweir.llm.pii_surrogates import generate_surrogate, apply_original_format
from eventweir.operators.frames import union_all, with_columns_evaluated_once
from eventweir.operators.skew import join_lookup, filter_by_keys
from eventweir.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Session config that holds the HMAC key. Spark redacts configs with "secret" in their name from its logs.
SECRET_CONFIG_KEY = "spark.eventweir.pii.secret"

_ENTITY_KEYS = ["kind", "identity"]
_SURROGATE_COLUMNS = ["kind", "surrogate"]
_REPLACED_ENTITIES_TYPE = "array<struct<kind: string, surrogate: string>>"


def replace_entities(
    docs: DataFrame, text_column: str = "text", secret: str | None = None
) -> DataFrame:
    """Replace the entities in `text_column` with surrogates, and list each `kind` and `surrogate` in `entities`.

    Detects email and IP addresses; phone, card, bank account and social security numbers; secrets;
    and names that follow a title or start with a known given name. Once a text names a person,
    standalone occurrences of each part of the name in that text are also replaced. The gender of an
    unknown given name is decided by majority vote of its titles in the corpus, with ties going to female.

    Surrogates are keyed by `secret`, falling back to the session's `spark.eventweir.pii.secret`.
    The same key gives the same surrogates across corpora, except where a collision had to be resolved
    or a name's titles differ. If neither is set, the key is a digest of all entities, so reruns are
    deterministic and deriving the key requires knowing the corpus. The key can be recovered from
    query plans, and scratch storage holds the original texts until it is cleared, so treat both as
    being as sensitive as the input.

    Returns one row per input row. Texts without entities, including null and empty ones, are left
    unchanged and are not shuffled. Duplicate rows get the same result.
    """
    passthrough = PassthroughColumns(docs, text_column, "entities")
    clean_docs = (
        docs.filter(~has_entities(text_column))
        .drop("entities")
        .withColumn("entities", array().cast(_REPLACED_ENTITIES_TYPE))
    )
    flagged_docs = docs.filter(has_entities(text_column)).select(
        *alias_columns(
            text=col(text_column),
            others=passthrough.packed,
            names=extract_person_names(text_column),
            row=monotonically_increasing_id(),
        )
    )
    flagged_docs = materialize(flagged_docs)

    pattern = build_mention_pattern("names")
    mentions, mention_count = materialize_with_count(
        parse_mentions(_extract_mentions(flagged_docs, pattern))
    )
    surrogates = assign_surrogates(
        mentions, secret or docs.sparkSession.conf.get(SECRET_CONFIG_KEY, None)
    )

    formatted_surrogate = apply_original_format(
        *map(col, ("surrogate", "kind", "value", "separators"))
    )
    replacements = join_lookup(
        mentions, surrogates, _ENTITY_KEYS, fact_count=mention_count
    ).select(
        "row",
        struct(
            "place",
            "kind",
            concat("lead", formatted_surrogate, "tail").alias("surrogate"),
        ).alias("replaced"),
    )
    replacements_by_row = replacements.groupBy("row").agg(
        sort_array(collect_list("replaced")).alias("replaced")
    )
    text_parts = zip_with(
        split("text", pattern),
        "replaced.surrogate",
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    # A name match may consist only of titles, so a flagged text can have no mentions.
    replacements_or_empty = coalesce(
        "replaced", array().cast(replacements_by_row.schema["replaced"].dataType)
    )
    rewritten_docs = (
        flagged_docs.join(replacements_by_row, "row", "left")
        .withColumn("replaced", replacements_or_empty)
        .select(
            *passthrough.unpacked("others"),
            array_join(text_parts, "").alias(text_column),
            transform("replaced", lambda entity: entity.dropFields("place")).alias(
                "entities"
            ),
        )
    )
    return clean_docs.unionByName(rewritten_docs)


def _extract_mentions(flagged_docs: DataFrame, pattern: Column) -> DataFrame:
    """Return each `mention` with its `row` id, its match index (`place`) and the `gender` implied by a title in that text."""
    names_by_gender = {
        gender: when(size("names") > 0, extract_titled_given_names("text", gender))
        for gender in GENDERED_TITLES
    }
    matches = posexplode(regexp_extract_all("text", pattern, 0)).alias(
        "place", "mention"
    )
    mentions = with_columns_evaluated_once(flagged_docs, **names_by_gender).select(
        "row", *names_by_gender, matches
    )
    genders = (
        when(array_contains(gender, col("mention")), gender)
        for gender in names_by_gender
    )
    return mentions.withColumn("gender", coalesce(*genders)).drop(*names_by_gender)


def assign_surrogates(mentions: DataFrame, secret: str | None) -> DataFrame:
    """Assign a `surrogate` to each distinct (`kind`, `identity`) pair in `mentions`.

    A candidate is generated for each entity. It collides if it matches a real identity, is already
    assigned, or was also generated for an entity that sorts earlier; those entities are retried.
    Repeated collisions expand the value space, so the loop terminates even if a format's values are exhausted.
    """
    female_count, male_count = (
        count_if(col("gender") == gender) for gender in ("female", "male")
    )
    gender = when(male_count > female_count, "male").when(female_count > 0, "female")
    entities = mentions.groupBy(*_ENTITY_KEYS).agg(
        *alias_columns(lead=F.min("lead"), gender=gender)
    )
    digests = {
        half: bit_xor(xxhash64(lit(half), *_ENTITY_KEYS)) for half in ("high", "low")
    }
    pending, metrics = materialize_with_metrics(entities, **digests)
    key = (secret or f"{metrics['high']} {metrics['low']}").encode()
    pending_count = metrics["count"]

    real_identities = pending.select("kind", col("identity").alias("surrogate"))
    assignments = []
    for attempt in count():
        candidate = generate_surrogate(
            *map(col, ("kind", "identity", "lead", "gender")), key, attempt
        )
        candidates = materialize(pending.withColumn("surrogate", candidate))
        collisions = filter_by_keys(
            union_all([real_identities, *assignments]).select(*_SURROGATE_COLUMNS),
            candidates,
            _SURROGATE_COLUMNS,
            pending_count,
        )
        deduplicated = candidates.groupBy(*_SURROGATE_COLUMNS).agg(
            F.min("identity").alias("identity")
        )
        accepted, accepted_count = materialize_with_count(
            deduplicated.join(collisions, _SURROGATE_COLUMNS, "left_anti")
        )
        assignments.append(accepted)
        pending = candidates.join(accepted, _ENTITY_KEYS, "left_anti")
        pending_count = pending_count - accepted_count
        if not pending_count:
            return union_all(assignments)
