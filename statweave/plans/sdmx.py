"""SDMX messages as labelled monthly observations, plus the dimension reports around them.

A message is parsed into one row (``sources.sdmx``). Everything a
message needs to decode itself, its own code lists, stays in that row: series
codes are decoded by looking them up in the same row's code lists before the
series are exploded, so decoding is narrow (no join, no shuffle) and a
message's labels can never leak into another message. Shuffles happen only for
cross-message questions: per-dataset counts, revisions, the newest value per
key, and the join with the request that asked for the message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statweave.functions.parse import (
    MONTH_NAMES,
    month_first_day,
    month_last_day,
    month_number,
    parse_locale_number,
    split_token,
    year_number,
)
from statweave.operators.nested import explode_rows
from statweave.sources.sdmx import parse_messages
from statweave.sources.sinks import publish_parquet
from statweave.tables import read_table

# Concepts of the key and the attributes that the jobs read by name.
REGION = "TERR"
KIND = "KIND"
GOODS = "GOODS"
PERIOD = "PERIOD"
UNIT = "UNIT"

FILTERS_SCHEMA = "id string, selectedFilterIds array<string>, years array<int>, periods array<string>"


def messages(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """Parsed messages: ``(message_id, request_id, dataset_id, fetched_at, code_lists, series)``."""
    raw = raw if raw is not None else read_table(spark, root, "sdmx_messages")
    return parse_messages(raw)


def pair_value(pairs: Column, concept: str | Column) -> Column:
    """Value of ``concept`` among (concept, value) pairs; the last one if repeated, else NULL."""
    c = F.lit(concept) if isinstance(concept, str) else concept
    return F.get(F.reverse(F.filter(pairs, lambda p: p["concept"] == c)), 0)["value"]


def has_concept(pairs: Column, concept: str) -> Column:
    return F.exists(pairs, lambda p: p["concept"] == F.lit(concept))


def codes_of(concept: str | Column) -> Column:
    """All (code, label) entries of the message's code lists whose id equals ``concept`` exactly."""
    c = F.lit(concept) if isinstance(concept, str) else concept
    return F.flatten(F.transform(F.filter("code_lists", lambda cl: cl["id"] == c), lambda cl: cl["codes"]))


def _labels(codes: Column, code: Column) -> Column:
    """Labels of ``code`` in ``codes``: none when unknown, several when listed several times."""
    return F.transform(F.filter(codes, lambda e: e["code"] == code), lambda e: e["label"])


def _code_book(codes: Column) -> Column:
    """``codes`` prepared for very many look-ups: their codes and labels apart, and whether a code is listed several times."""
    names = F.transform(codes, lambda e: e["code"])
    return F.struct(codes.alias("all"), names.alias("codes"), F.transform(codes, lambda e: e["label"]).alias("labels"),
                    (F.size(F.array_distinct(names)) < F.size(names)).alias("repeats"))


def _labels_in(book: Column, code: Column) -> Column:
    """As ``_labels``. Only a list that repeats codes is gone through entry by entry."""
    place = F.array_position(book["codes"], code)
    return F.when(book["repeats"], _labels(book["all"], code)).when(place > 0, F.array(F.get(book["labels"], (place - 1).cast("int")))).otherwise(
        F.array().cast("array<string>"))


def series_rows(parsed: DataFrame) -> DataFrame:
    """One row per Series with its 1-based ``series_pos``, ``key``, ``attrs`` and ``obs``."""
    ids = [c for c in ("message_id", "request_id", "dataset_id", "fetched_at") if c in parsed.columns]
    s = explode_rows(parsed, "series", "s", *ids, pos="pos")
    return s.select(*ids, (F.col("pos") + 1).cast("int").alias("series_pos"), "s.key", "s.attrs", "s.obs")


def code_list_rows(parsed: DataFrame) -> DataFrame:
    """One row per Code of every CodeList: ``(message_id, concept, code_pos, code, label)``."""
    lists = explode_rows(parsed, "code_lists", "cl", "message_id", "dataset_id")
    codes = explode_rows(lists, "cl.codes", "c", "message_id", "dataset_id", F.col("cl.id").alias("concept"), pos="pos")
    return codes.select(
        "message_id", "dataset_id", "concept", (F.col("pos") + 1).cast("int").alias("code_pos"),
        F.col("c.code").alias("code"), F.col("c.label").alias("label"),
    )


# ---------------------------------------------------------------- scans


def sdmx_series_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every Series with its key and attributes as concept-to-value maps and its Obs count."""

    def as_map(pairs: Column) -> Column:
        named = F.filter(pairs, lambda p: p["concept"].isNotNull())
        concepts = F.array_distinct(F.transform(named, lambda p: p["concept"]))
        return F.map_from_arrays(concepts, F.transform(concepts, lambda c: pair_value(named, c)))

    s = series_rows(messages(spark, root))
    return s.select(
        "message_id", "series_pos", as_map(F.col("key")).alias("series_key"),
        as_map(F.col("attrs")).alias("attributes"), F.size("obs").cast("int").alias("obs_count"),
    )


def sdmx_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each message's code lists flattened into (message, concept, code, label) rows."""
    return code_list_rows(messages(spark, root)).drop("dataset_id")


def sdmx_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every observation of every series with its year text and parsed value."""
    s = series_rows(messages(spark, root))
    o = explode_rows(s, "obs", "o", "message_id", "series_pos", pos="pos")
    return o.select(
        "message_id", "series_pos", (F.col("pos") + 1).cast("int").alias("obs_pos"),
        F.col("o.time").alias("year"), F.col("o.value_text").alias("value_text"),
        parse_locale_number(F.col("o.value_text")).alias("value"),
    )


def sdmx_attribute(spark: SparkSession, root: str) -> DataFrame:
    """The PERIOD and UNIT attributes of every series, found by concept name."""
    s = series_rows(messages(spark, root))
    return s.select(
        "message_id", "series_pos", pair_value(F.col("attrs"), PERIOD).alias("period"),
        pair_value(F.col("attrs"), UNIT).alias("unit"),
    )


def sdmx_key_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Each series' key as (position, concept, code) rows, position 0-based."""
    s = series_rows(messages(spark, root))
    k = explode_rows(s, "key", "k", "message_id", "series_pos", pos="position")
    return k.select("message_id", "series_pos", F.col("position").cast("int"),
                    F.col("k.concept").alias("concept"), F.col("k.value").alias("code"))


def select_code_list(spark: SparkSession, root: str, concept: str = REGION) -> DataFrame:
    """The code list of one concept, the list id matched by equality ('_' is not a wildcard)."""
    rows = code_list_rows(messages(spark, root))
    return rows.where(F.col("concept") == F.lit(concept)).select("message_id", "code_pos", "code", "label")


def month_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each series' PERIOD attribute with its month number; unknown names keep their row."""
    s = series_rows(messages(spark, root))
    period = pair_value(F.col("attrs"), PERIOD)
    return s.select("message_id", "series_pos", period.alias("period"), month_number(period).alias("month"))


def month_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (year, period) pairs of all observations with the month's first and last day."""
    s = series_rows(messages(spark, root))
    pairs = explode_rows(
        s, F.transform("obs", lambda o: o["time"]), "year", pair_value(F.col("attrs"), PERIOD).alias("period")
    ).distinct()
    month = month_number("period")
    y = year_number("year")
    return pairs.select(
        "year", "period", month.alias("month"),
        month_first_day(y, month).alias("date_from"), month_last_day(y, month).alias("date_to"),
    )


def decode_dimension(spark: SparkSession, root: str, concept: str = REGION) -> DataFrame:
    """One key dimension's code replaced by its label(s) from the same message's code list."""
    parsed = messages(spark, root).withColumn("codes", codes_of(concept))
    per_series = explode_rows(
        parsed,
        F.transform(
            "series",
            lambda s: F.struct(
                has_concept(s["key"], concept).alias("has"),
                pair_value(s["key"], concept).alias("code"),
                _labels(F.col("codes"), pair_value(s["key"], concept)).alias("labels"),
            ),
        ),
        "s", "message_id", pos="pos",
    ).where("s.has")
    return explode_rows(
        per_series, "s.labels", "label",
        "message_id", (F.col("pos") + 1).cast("int").alias("series_pos"), F.col("s.code").alias("code"),
    )


def used_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code-list entries that some series of the same message uses (concept and exact code)."""
    parsed = messages(spark, root)
    in_use = F.array_distinct(
        F.flatten(F.transform("series", lambda s: s["key"]))
    )
    lists = explode_rows(parsed, "code_lists", "cl", "message_id", in_use.alias("in_use"))
    codes = explode_rows(lists, "cl.codes", "c", "message_id", "in_use", F.col("cl.id").alias("concept"), pos="pos")
    kept = codes.where(
        F.exists("in_use", lambda k: (k["concept"] == F.col("concept")) & (k["value"] == F.col("c.code")))
    )
    return kept.select(
        "message_id", "concept", (F.col("pos") + 1).cast("int").alias("code_pos"),
        F.col("c.code").alias("code"), F.col("c.label").alias("label"),
    )


def distinct_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Which concept sits at each key position, per dataset, with the number of series showing it."""
    s = series_rows(messages(spark, root))
    k = explode_rows(s, "key", "k", "dataset_id", pos="position")
    return k.groupBy("dataset_id", F.col("position").cast("int").alias("position"),
                     F.col("k.concept").alias("concept")).agg(F.count("*").alias("series_count"))


def distinct_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes in use per dataset and dimension, with series and message counts.

    A series listing the same (concept, code) twice counts once. The message
    count is a distinct count, taken in a second partial aggregation over
    (dataset, concept, code, message) so no group is ever collected.
    """
    s = series_rows(messages(spark, root))
    k = explode_rows(s, F.array_distinct("key"), "k", "dataset_id", "message_id", "series_pos")
    per_msg = k.groupBy("dataset_id", F.col("k.concept").alias("concept"), F.col("k.value").alias("code"),
                        "message_id").agg(F.count("*").alias("n"))
    return per_msg.groupBy("dataset_id", "concept", "code").agg(
        F.sum("n").alias("series_count"), F.count("*").alias("messages")
    )


def unknown_code_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Key codes missing from their message's code list (decoding would drop those observations).

    The report is published as Parquet (next to the observations when
    ``output`` is a sibling of their folder) and read back.
    """
    return publish_parquet(spark, unknown_codes(spark, root), output, "unknown_code_report")


def unknown_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per message, concept and code unknown to that message's lists: series and Obs counts."""
    parsed = messages(spark, root)
    known = F.flatten(
        F.transform(
            "code_lists",
            lambda cl: F.transform(
                cl["codes"], lambda c: F.named_struct(F.lit("concept"), cl["id"], F.lit("value"), c["code"])
            ),
        )
    )
    per_series = explode_rows(
        parsed,
        F.transform("series", lambda s: F.struct(F.array_distinct(s["key"]).alias("key"),
                                                 F.coalesce(F.size(s["obs"]), F.lit(0)).alias("n_obs"))),
        "s", "message_id", known.alias("known"),
    )
    unknown = explode_rows(per_series, F.array_except("s.key", "known"), "k", "message_id", "s.n_obs")
    return unknown.groupBy("message_id", F.col("k.concept").alias("concept"), F.col("k.value").alias("code")).agg(
        F.count("*").alias("series_count"), F.sum("n_obs").cast("bigint").alias("obs_count")
    )


def unknown_period_report(spark: SparkSession, root: str) -> DataFrame:
    """PERIOD values that are not exact month names, per dataset, with series and Obs counts."""
    s = series_rows(messages(spark, root))
    period = pair_value(F.col("attrs"), PERIOD)
    bad = s.select("dataset_id", period.alias("period"), F.size("obs").alias("n_obs")).where(
        ~F.coalesce(F.col("period").isin(*MONTH_NAMES), F.lit(False))
    )
    return bad.groupBy("dataset_id", "period").agg(
        F.count("*").alias("series_count"), F.sum("n_obs").cast("bigint").alias("obs_count")
    )


def code_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(concept, code) pairs carrying more than one distinct label across or within messages.

    One aggregation per (concept, code): its distinct labels (a short set) and
    the number of distinct messages listing it.
    """
    rows = code_list_rows(messages(spark, root))
    per_code = rows.groupBy("concept", "code").agg(
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.count_distinct("message_id").alias("messages"),
    )
    return per_code.where(F.size("labels") > 1).select("concept", "code", "labels", "messages")


def series_identity(key: Column) -> Column:
    """A 64-bit fingerprint of a series key as a set of (concept, code) pairs."""
    return F.xxhash64(F.array_sort(F.array_distinct(key)))


def approx_distinct_series(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per dataset: the number of messages and a HyperLogLog estimate of distinct series."""
    parsed = messages(spark, root)
    per_msg = parsed.select(
        "dataset_id", F.transform("series", lambda s: series_identity(s["key"])).alias("ids")
    )
    # Messages are counted by their first row, so that one sketch per dataset and task is enough.
    ids = per_msg.select("dataset_id", F.posexplode_outer("ids").alias("pos", "sid"))
    return ids.groupBy("dataset_id").agg(
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("exact_messages"),
        F.greatest(F.approx_count_distinct("sid", rsd), F.lit(1)).cast("bigint").alias("series_estimate"),
    )


def approx_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per dataset: the exact count of parsed values and approximate median and 90th percentile."""
    obs = explode_rows(series_rows(messages(spark, root)), "obs", "o", "dataset_id")
    vals = obs.select("dataset_id", parse_locale_number(F.col("o.value_text")).alias("v")).where("v is not null")
    q = vals.groupBy("dataset_id").agg(
        F.count("*").alias("n"), F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select("dataset_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ------------------------------------------------------- labelled observations


def decoded_series(parsed: DataFrame) -> DataFrame:
    """One row per Series with its raw codes, their labels from the same message, period and obs.

    Labels are looked up inside the message row, before the series are exploded,
    so each message's code lists are read once and never copied per series.
    """
    m = parsed.select(
        "*", *[_code_book(codes_of(c)).alias(name) for c, name in ((REGION, "terr_codes"), (KIND, "kind_codes"), (GOODS, "goods_codes"))]
    )

    def decode(s: Column, i: Column) -> Column:
        terr, kind, goods = (pair_value(s["key"], c) for c in (REGION, KIND, GOODS))
        with_goods = has_concept(s["key"], GOODS)
        return F.struct(
            (i + 1).alias("series_pos"), s["key"].alias("key"),
            terr.alias("terr_code"), kind.alias("kind_code"), F.when(with_goods, goods).alias("goods_code"),
            _labels_in(F.col("terr_codes"), terr).alias("regions"),
            _labels_in(F.col("kind_codes"), kind).alias("kinds"),
            F.when(with_goods, _labels_in(F.col("goods_codes"), goods))
            .otherwise(F.array(F.lit(None).cast("string"))).alias("goods"),
            pair_value(s["attrs"], PERIOD).alias("period"),
            s["obs"].alias("obs"),
        )

    ids = [c for c in ("message_id", "request_id", "dataset_id", "fetched_at") if c in parsed.columns]
    return explode_rows(m, F.transform("series", decode), "s", *ids).select(*ids, "s.*")


def labelled_observations(series: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Explode decoded series into observations: a code missing from its list drops the row,
    a code listed n times gives n rows, an unknown month keeps the row with NULL dates.

    ``extra`` names further columns of the series to keep, or ``obs_pos``, an observation's place in its series.
    """
    month = month_number(F.col("period"))
    rows = explode_rows(series, "regions", "region",
                        "message_id", "dataset_id", *[c for c in extra if c != "obs_pos"], month.alias("month"), "kinds", "goods", "obs")
    rows = explode_rows(rows, "kinds", "type_indicator", *[c for c in rows.columns if c != "kinds"])
    rows = explode_rows(rows, "goods", "goods_label", *[c for c in rows.columns if c != "goods"])
    rows = explode_rows(rows, "obs", "o", *[c for c in rows.columns if c != "obs"], pos="obs_pos")
    year = year_number(F.col("o.time"))
    return rows.select(
        "message_id", "dataset_id", "region", "type_indicator", F.col("goods_label").alias("goods"),
        parse_locale_number(F.col("o.value_text")).alias("indicator_value"),
        month_first_day(year, F.col("month")).alias("date_from"),
        month_last_day(year, F.col("month")).alias("date_to"),
        *extra,
    )


def monthly_observations(parsed: DataFrame) -> DataFrame:
    """Labelled monthly observations of parsed messages (each decoded with its own code lists)."""
    return labelled_observations(decoded_series(parsed))


def sdmx_monthly_observations(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every landed message as labelled monthly observations, published as Parquet.

    The result replaces the previous one at ``output`` (a fresh folder under the
    session's checkpoint folder when not given) and is read back from there.
    """
    obs = monthly_observations(messages(spark, root))
    return publish_parquet(spark, obs, output, "sdmx_monthly_observations")


def request_selection(spark: SparkSession, root: str) -> DataFrame:
    """Each request's selection: ``(request_id, selection, years, periods)``.

    ``selection`` lists, per concept named in selectedFilterIds, the codes
    allowed for it (tokens split at the first '_').
    """
    req = read_table(spark, root, "data_requests")
    f = F.from_json("filters", FILTERS_SCHEMA)
    # A token without '_' names no concept and is ignored.
    toks = F.filter(
        F.transform(
            F.coalesce(f["selectedFilterIds"], F.array().cast("array<string>")),
            lambda t: F.struct(split_token(t)[0].alias("concept"), split_token(t)[1].alias("code")),
        ),
        lambda t: t["concept"].isNotNull(),
    )
    r = req.select("request_id", toks.alias("toks"), f["years"].alias("years"), f["periods"].alias("periods"))
    concepts = F.array_distinct(F.transform("toks", lambda t: t["concept"]))
    sel = F.transform(
        concepts,
        lambda c: F.struct(c.alias("concept"),
                           F.transform(F.filter("toks", lambda t: t["concept"] == c), lambda t: t["code"]).alias("codes")),
    )
    return r.select("request_id", sel.alias("selection"), "years", "periods")


def matches_selection(key: Column, selection: Column) -> Column:
    """True when, for every concept named, the key's code for it is one of the listed codes."""
    return F.coalesce(
        F.forall(selection, lambda s: F.array_contains(s["codes"], pair_value(key, s["concept"]))),
        F.lit(False),
    )


def dimension_selection(spark: SparkSession, root: str) -> DataFrame:
    """Series whose key codes match the members their message's request selected.

    Only compact (message, series, key) rows meet the requests in the join; a
    message without a request keeps no series.
    """
    s = series_rows(messages(spark, root)).select("message_id", "request_id", "series_pos", "key")
    sel = request_selection(spark, root)
    kept = s.join(sel, "request_id").where(matches_selection(F.col("key"), F.col("selection")))
    return kept.select("message_id", "series_pos", "request_id")


def sdmx_selected_observations(spark: SparkSession, root: str) -> DataFrame:
    """Labelled observations restricted to their request: listed codes, year range and months.

    A message meets its request once and is cut down in its own row, before its series are decoded.
    """
    asked = messages(spark, root).join(request_selection(spark, root), "request_id")
    chosen = F.filter("series", lambda s: matches_selection(s["key"], F.col("selection"))
                      & F.coalesce(F.array_contains("periods", pair_value(s["attrs"], PERIOD)), F.lit(False)))
    in_range = lambda o: year_number(o["time"]).between(F.get("years", 0), F.get("years", 1))
    chosen = F.transform(chosen, lambda s: s.withField("obs", F.filter(s["obs"], in_range)))
    return labelled_observations(decoded_series(asked.withColumn("series", chosen)), extra=("request_id",))


def request_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """Per message: series delivered outside its request's selection and requested territories missing."""
    parsed = messages(spark, root)
    per_msg = parsed.select(
        "message_id", "request_id",
        F.transform("series", lambda s: s["key"]).alias("keys"),
    )
    sel = request_selection(spark, root).withColumnRenamed("request_id", "req_id")
    j = per_msg.join(sel, per_msg["request_id"] == sel["req_id"], "left")
    total = F.size("keys")
    inside = F.when(
        F.col("req_id").isNotNull(),
        F.size(F.filter("keys", lambda k: matches_selection(k, F.col("selection")))),
    ).otherwise(0)
    wanted = F.coalesce(
        F.get(F.filter("selection", lambda s: s["concept"] == F.lit(REGION)), 0)["codes"],
        F.array().cast("array<string>"),
    )
    delivered = F.transform("keys", lambda k: pair_value(k, REGION))
    missing = F.array_sort(F.array_distinct(F.array_except(wanted, delivered)))
    return j.select(
        "message_id", "request_id", total.cast("bigint").alias("series_total"),
        (total - inside).cast("bigint").alias("series_outside"),
        F.when(F.col("req_id").isNotNull(), missing).otherwise(F.array().cast("array<string>")).alias("missing_terr"),
    )


def positional_zip(spark: SparkSession, root: str) -> DataFrame:
    """Per message, the k-th Time text paired with the k-th ObsValue value, up to the shorter list.

    Both sequences are built inside the message row in document order, so the
    pairing cannot depend on how rows are split or ordered in storage.
    """
    parsed = messages(spark, root)
    obs = F.flatten(F.transform("series", lambda s: s["obs"]))
    left = F.filter(F.transform(obs, lambda o: o["time"]), lambda t: t.isNotNull())
    right = F.filter(F.transform(obs, lambda o: o["value_text"]), lambda v: v.isNotNull())
    n = F.least(F.size(left), F.size(right))
    pairs = F.slice(F.arrays_zip(left.alias("year"), right.alias("value_text")), 1, n)
    z = explode_rows(parsed, pairs, "p", "message_id", pos="pos")
    return z.select("message_id", (F.col("pos") + 1).cast("int").alias("ordinal"),
                    F.col("p.year").alias("year"), F.col("p.value_text").alias("value_text"))


# ------------------------------------------------------------ revisions


def observation_candidates(parsed: DataFrame) -> DataFrame:
    """Every Obs with its raw key codes, year, period and parsed value, in document order."""
    s = series_rows(parsed)
    o = explode_rows(
        s, "obs", "o",
        "message_id", "request_id", "dataset_id", "fetched_at", "series_pos",
        pair_value(F.col("key"), REGION).alias("terr_code"),
        pair_value(F.col("key"), KIND).alias("kind_code"),
        F.when(has_concept(F.col("key"), GOODS), pair_value(F.col("key"), GOODS)).alias("goods_code"),
        pair_value(F.col("attrs"), PERIOD).alias("period"),
        pos="obs_pos",
    )
    return o.select(
        "*", F.col("o.time").alias("year_text"), parse_locale_number(F.col("o.value_text")).alias("value")
    ).drop("o")


def sdmx_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Observation values that change between successive messages answering the same request."""
    cand = observation_candidates(messages(spark, root))
    key = ["request_id", "terr_code", "kind_code", "goods_code", "year_text", "period"]
    # Last in document order; positions are below 2^31, so the order is an exact long.
    doc_order = F.col("series_pos").cast("long") * (1 << 31) + F.col("obs_pos")
    per_msg = cand.groupBy(*key, "message_id", "fetched_at").agg(
        F.max_by("value", doc_order).alias("value")
    )
    w = Window.partitionBy(*key).orderBy("fetched_at", "message_id")
    prev = per_msg.select(
        "*", F.lag("message_id").over(w).alias("previous_message_id"), F.lag("value").over(w).alias("previous_value")
    )
    changed = prev.where(F.col("previous_message_id").isNotNull() & ~F.col("value").eqNullSafe(F.col("previous_value")))
    return changed.select(
        "request_id", "terr_code", "kind_code", "goods_code", F.col("year_text").alias("year"), "period",
        "previous_message_id", "previous_value", "message_id", "value",
    )
