"""Template-based boilerplate line removal using a fixed-depth parse tree (Drain; He et al., 2017).

The tree routes each line to a leaf by its token count and then by its leading tokens. A log parser
would compare the lines in a leaf sequentially. This implementation instead counts how many lines in
the leaf have each token at each position, which is order-independent and does not require a large
leaf to fit in one task. Tokens shared by enough lines form a line's template, and the rest are its
variable fields. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numeric import zero_if_null
from tillworks.llm.corpus import DOC_KEY_COLUMNS, document_key, to_keyed_rows
from tillworks.operators.joins import MAX_BROADCAST_KEYS, filter_by_keys, look_up
from tillworks.runtime import Materializer, materialize, working_tables

WILDCARD = "<*>"

# Tokens treated as variable fields at any position: those with a digit, email addresses and URLs.
_FIELD_HINT_PATTERN = r"[0-9@:]"
_FIELD_PATTERN = r"(?<!\S)\S*?(?:[0-9@]|://)\S*+"
_TOKENS_IN_ONE_TASK = 50_000


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for template mining and boilerplate removal.

    A template is recurring if it appears in at least ``min_documents`` documents; duplicate rows
    count once. A line is generalised if at least a ``similarity`` fraction of its tokens after the
    ``leading_tokens`` also appear in other lines of its leaf. A line whose fraction of literal
    (non-field) tokens is below ``min_literal``, such as a row of numbers, only matches exactly.
    With ``keep_first``, the document with the smallest id keeps its lines so that no passage is
    lost from the corpus; lines longer than ``long_line_tokens`` then need only two documents to
    count as recurring.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_literal: float = 0.3
    min_documents: int = 3
    keep_first: bool = True
    long_line_tokens: int = 50


def remove_template_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove lines that match a recurring template.

    Returns ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_dropped``. Text is split on line
    feeds. Blank lines and lines repeated only within one document are kept. A null text stays null
    and has zero lines.
    """
    arrays_to_count = {
        "n_lines": F.split("row.text", "\n"),
        "n_dropped": F.col("line_numbers"),
    }
    return _with_dropped_lines(docs, config).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        *(
            zero_if_null(F.array_size(array)).cast("bigint").alias(name)
            for name, array in arrays_to_count.items()
        ),
    )


def clean_documents(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove template lines, preserving all columns, and drop rows left blank by the removal."""
    annotated = _with_dropped_lines(docs, config).withColumn(
        "remaining", _remaining_text()
    )
    retained = annotated.where(
        F.isnull("line_numbers") | F.col("remaining").rlike(r"\S")
    )
    cleaned_row = F.col("row").withField("text", F.col("remaining"))
    return retained.select(cleaned_row.alias("row")).select("row.*")


def _with_dropped_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    with working_tables(docs.sparkSession) as store:
        lines = store(_assign_line_templates(docs, config, store))
        doc_key = F.struct(*DOC_KEY_COLUMNS)
        is_long_duplicate = (
            F.col("is_long") & F.lit(config.keep_first) & (F.col("documents") > 1)
        )
        recurring_templates = (
            lines.select("template", "is_long", *DOC_KEY_COLUMNS)
            .distinct()
            .groupBy("template", "is_long")
            .agg(F.count("*").alias("documents"), F.min(doc_key).alias("first"))
            .where((F.col("documents") >= config.min_documents) | is_long_duplicate)
            .select("template", "first")
        )
        dropped_lines = look_up(lines, recurring_templates, ["template"], "inner")
        if config.keep_first:
            dropped_lines = dropped_lines.where(doc_key != F.col("first"))
        dropped_lines = materialize(
            dropped_lines.select(*DOC_KEY_COLUMNS, "line_number")
        )
    return _with_line_numbers(to_keyed_rows(docs), dropped_lines, "left")


def _with_line_numbers(docs: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Add each document's ``line_numbers``, broadcasting them if few to avoid shuffling texts."""
    lines_by_doc = lines.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("line_number").alias("line_numbers")
    )
    if lines.count() <= MAX_BROADCAST_KEYS:
        return docs.join(F.broadcast(lines_by_doc), list(DOC_KEY_COLUMNS), how)
    return look_up(docs, lines_by_doc, DOC_KEY_COLUMNS, how)


def _remaining_text() -> Column:
    def remove_dropped_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("line_numbers")
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split text to a lambda argument so it is evaluated once rather than once per line.
    cleaned_text = F.transform(
        F.array(F.split("row.text", "\n")), remove_dropped_lines
    )[0]
    return F.when(F.isnull("line_numbers"), F.col("row.text")).otherwise(cleaned_text)


def _assign_line_templates(
    docs: DataFrame, config: TemplateTreeConfig, store: Materializer
) -> DataFrame:
    """Return document key, ``line_number``, ``is_long`` and ``template`` hash per non-blank line.

    Lines with identical tokens have the same shape. Only one example line per shape is re-read,
    and only if its leaf contains more than one shape.
    """
    texts = docs.select(*document_key(), "text")
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    parsed = _parse_lines(
        texts.select(*DOC_KEY_COLUMNS, exploded_lines).where(
            F.col("line").rlike(r"\S")
        ),
        config,
    )
    is_long = (F.size("tokens") > config.long_line_tokens).alias("is_long")
    lines = store(
        parsed.select(*DOC_KEY_COLUMNS, "line_number", is_long, "leaf", "shape")
    )
    leaves = lines.groupBy("leaf").agg(
        (F.min("shape") < F.max("shape")).alias("is_crowded")
    )
    examples = store(
        look_up(lines, leaves.where("is_crowded"), ["leaf"], "left_semi")
        .groupBy("shape")
        .agg(F.min(F.struct(*DOC_KEY_COLUMNS, "line_number")).alias("example"))
        .select("example.*")
    )
    example_lines = (
        _with_line_numbers(texts, examples, "inner")
        .select(F.split("text", "\n").alias("lines"), "line_numbers")
        .select(
            F.explode(F.transform("line_numbers", lambda n: F.col("lines")[n])).alias(
                "line"
            )
        )
    )
    shapes = store(
        _parse_lines(example_lines, config)
        .where("has_template")
        .select("leaf", "shape", "tokens")
    )
    generalised = look_up(
        lines.drop("leaf"), _generalise_shapes(shapes, config, store), ["shape"]
    )
    return generalised.select(
        *DOC_KEY_COLUMNS,
        "line_number",
        "is_long",
        F.coalesce("template", "shape").alias("template"),
    )


def _parse_lines(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Add ``tokens``, with fields masked by wildcards, and the ``leaf`` and ``shape`` hashes."""
    line = F.col("line")
    masked = F.col("masked")
    tokens = F.col("tokens")
    with_wildcards = F.when(
        line.rlike(_FIELD_HINT_PATTERN),
        F.regexp_replace(line, _FIELD_PATTERN, WILDCARD),
    )
    has_template = F.size(
        F.array_remove(masked, WILDCARD)
    ) >= config.min_literal * F.size(masked)
    return (
        lines.withColumn("masked", _tokenize(with_wildcards.otherwise(line)))
        .withColumn("has_template", has_template)
        .withColumn(
            "tokens", F.when(F.col("has_template"), masked).otherwise(_tokenize(line))
        )
        .withColumn(
            "leaf",
            F.xxhash64(F.size(tokens), F.slice(tokens, 1, config.leading_tokens)),
        )
        .withColumn("shape", F.xxhash64(tokens))
    )


def _tokenize(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def _generalise_shapes(
    shapes: DataFrame, config: TemplateTreeConfig, store: Materializer
) -> DataFrame:
    """Compute the ``template`` of each ``shape`` that is similar enough to others in its leaf.

    A slot is a (leaf, position, token) combination, and its support is the number of shapes that
    contain it. A shape's support is the highest support reached by the required fraction of its
    slots. Slots with more than half of the shape's support are treated as constant.
    """
    leaf_sizes = shapes.groupBy("leaf").agg(
        F.sum(F.size("tokens")).alias("leaf_tokens")
    )
    large_leaves = store(
        leaf_sizes.where(F.col("leaf_tokens") > _TOKENS_IN_ONE_TASK).select("leaf")
    )
    # Count each small leaf within one partition, which avoids three shuffles of all its tokens.
    small_leaf_slots = _slots(
        filter_by_keys(shapes, large_leaves, keep=False).repartition("leaf"), config
    )
    small_leaf_slots = small_leaf_slots.withColumn(
        "support", F.count("*").over(Window.partitionBy("leaf", "slot"))
    )
    large_leaf_slots = _slots(filter_by_keys(shapes, large_leaves), config)
    large_leaf_slots = look_up(
        large_leaf_slots,
        large_leaf_slots.groupBy("slot").agg(F.count("*").alias("support")),
        ["slot"],
    )
    return _select_constant_slots(small_leaf_slots).union(
        _select_constant_slots(large_leaf_slots)
    )


def _slots(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    num_compared = F.size("tokens") - config.leading_tokens
    num_required = F.greatest(
        F.ceil(F.round(num_compared * config.similarity, 9)), F.lit(1)
    ).cast("int")
    return (
        shapes.distinct()
        .withColumn("required", num_required)
        .select(
            "shape", "leaf", "required", F.posexplode("tokens").alias("place", "token")
        )
        .where(F.col("place") >= config.leading_tokens)
        .select(
            "shape",
            "leaf",
            "required",
            F.xxhash64("leaf", "place", "token").alias("slot"),
        )
    )


def _select_constant_slots(slots: DataFrame) -> DataFrame:
    slots_by_support = F.sort_array(
        F.collect_list(F.struct("support", "slot")), asc=False
    )
    shape_support = F.element_at("slots", F.col("required"))["support"]
    constant_slots = F.filter("slots", lambda slot: 2 * slot["support"] > shape_support)
    return (
        slots.where(F.col("support") > 1)
        .groupBy("leaf", "shape", "required")
        .agg(slots_by_support.alias("slots"))
        .where(F.size("slots") >= F.col("required"))
        .select("shape", F.xxhash64(constant_slots).alias("template"))
    )
