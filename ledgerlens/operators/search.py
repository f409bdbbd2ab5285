"""Operator lookups and name search, as batch jobs over the operator dimension.

Single lookups return DataFrames; the logged-call variants answer every
logged request in one job. The operator dimension has one row per
operator; the search join evaluates each distinct search text against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cnpj import cnpj_digits
from ledgerlens.functions.text import fold_accents, like_contains
from ledgerlens.operators.star import OPERATOR_COLUMNS, with_operator_attributes

LIST_ROUTE = "/api/operadoras"
DETAIL_ROUTE = "/api/operadoras/{cnpj}"
HISTORY_ROUTE = "/api/operadoras/{cnpj}/despesas"

DEFAULT_PAGE = 1
DEFAULT_LIMIT = 10

# Operator numbers that one count covers when a page is looked for.
IDS_PER_RANGE = 1024

# Names are found by their runs of so many characters; a search goes by the longest that its text has.
RUN_LENGTHS = (1, 2, 3, 8, 32)
NAMES_PER_TASK = 2000


def search_operators(operators: DataFrame, term: str = "") -> DataFrame:
    """Operators whose name contains `term`, folding case and accents; '%' and '_' are wildcards."""
    return operators.where(like_contains(F.col("legal_name"), F.lit(term))).select("operator_id", "legal_name")


def list_operators(operators: DataFrame, page: int = DEFAULT_PAGE, limit: int = DEFAULT_LIMIT,
                   search: str = "") -> DataFrame:
    """One page of operators ordered by operator number, with the total match count.

    One row: data (the page as structs, in order), total, page, limit.
    Matches are counted per range of operator numbers. The counts tell in
    which ranges the page lies, and only rows of those are sorted, however
    deep the page is.
    """
    if page < 1 or limit < 0:
        raise ValueError("page must be at least 1 and limit at least 0")
    before, last = (page - 1) * limit, page * limit
    matches = operators.where(like_contains(F.col("legal_name"), F.lit(search))).withColumn(
        "id_range", F.floor(F.col("operator_id") / IDS_PER_RANGE)
    )
    counts = matches.groupBy("id_range").agg(F.count(F.lit(1)).alias("n"))
    # One row per range of numbers, so this running sum stays small.
    earlier = F.sum("n").over(Window.orderBy("id_range")) - F.col("n")
    on_page = counts.select("id_range", "n", earlier.alias("earlier")).where(
        (F.col("earlier") < last) & (F.col("earlier") + F.col("n") > before)
    )
    place = F.col("earlier") + F.row_number().over(Window.partitionBy("id_range").orderBy("operator_id"))
    paged = matches.join(on_page, "id_range").withColumn("place", place).where(
        (F.col("place") > before) & (F.col("place") <= last)
    )
    data = paged.agg(F.sort_array(F.collect_list(F.struct(*OPERATOR_COLUMNS))).alias("data"))
    return data.select(
        "data",
        counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar().alias("total"),
        F.lit(page).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("limit"),
    )


def has_tax_id(operator_id: Column, registry: DataFrame, cnpj: str) -> Column:
    """Whether the operator with this number has the tax id `cnpj`, as a filter for ledger lines.

    The operator numbers come from the prepared registry in a subquery: lines
    need no join, so others are dropped where they are read. 'N/D' is the
    tax id of operators for which the registry has none.
    """
    missing = cnpj == "N/D"
    listed = registry.where(F.col("cnpj") != F.lit(cnpj) if missing else F.col("cnpj") == F.lit(cnpj))
    found = F.array_contains(listed.agg(F.collect_set("operator_id")).scalar(), operator_id)
    return ~found if missing else found


def operator_detail(operators: DataFrame, cnpj: str) -> DataFrame:
    """Operators whose tax id equals `cnpj` exactly (no cleaning)."""
    return operators.where(F.col("cnpj") == F.lit(cnpj)).select(*OPERATOR_COLUMNS)


def expense_history(expenses: DataFrame, operators, cnpj: str) -> DataFrame:
    """Every expense line of the operators with tax id `cnpj`, newest period first.

    `operators` is the dimension table or `RegistryAttributes`; either way
    each line gets its operator's tax id and the lines are filtered on it.
    """
    lines = with_operator_attributes(
        expenses.select("operator_id", "member_id", "line_no", "year", "period_label", "amount"), operators, "cnpj"
    )
    return newest_first(lines.where(F.col("cnpj") == F.lit(cnpj)))


def newest_first(expenses: DataFrame) -> DataFrame:
    """Expense lines as a history shows them."""
    return expenses.select("member_id", "line_no", "year", "period_label", "amount").orderBy(
        F.col("year").desc(), F.col("period_label").desc(), "member_id", "line_no"
    )


def calls_on(calls: DataFrame, route: str) -> DataFrame:
    """Distinct logged calls of one route; a call logged twice is answered once."""
    return calls.where(F.col("route") == F.lit(route)).dropDuplicates(["call_id"])


def operator_detail_calls(calls: DataFrame, operators: DataFrame) -> DataFrame:
    """Answer every logged detail call: one row per (call, matching operator).

    Calls are joined to the dimension on the tax id as typed; the hot tax id
    asked about far more often than others sits on the large side of the
    join, which the planner broadcasts against or splits as a skewed key.
    """
    detail = calls_on(calls, DETAIL_ROUTE).select("call_id", "cnpj")
    return detail.join(operators, "cnpj").select("call_id", "operator_id", "cnpj", "legal_name", "modality", "state")


def expense_history_calls(calls: DataFrame, expenses: DataFrame, operators) -> DataFrame:
    """Answer every logged expense-history call with the operator's expense lines.

    Lines are tagged with their operator's tax id, kept when some call asked
    for it (a semi-join with the distinct requested ids), then fanned out to
    the calls. The final sort is by range, so one call with very many lines
    is split across tasks rather than gathered in one.
    """
    history = calls_on(calls, HISTORY_ROUTE).select("call_id", "cnpj")
    asked = history.select("cnpj").distinct()
    lines = with_operator_attributes(
        expenses.select("operator_id", "member_id", "line_no", "year", "period_label", "amount"), operators, "cnpj"
    ).join(asked, "cnpj", "left_semi")
    return (
        history.join(lines, "cnpj")
        .select("call_id", "member_id", "line_no", "year", "period_label", "amount")
        .orderBy("call_id", F.col("year").desc(), F.col("period_label").desc(), "member_id", "line_no")
    )


def unanswered_lookups(calls: DataFrame, operators: DataFrame) -> DataFrame:
    """Tax ids that calls asked for as no operator has them, and the operators that have just their digits.

    One row per tax id as typed: the number of its calls, and operator
    numbers in ascending order, none if the text holds no digits.
    """
    lookups = calls.where(F.col("route").isin(DETAIL_ROUTE, HISTORY_ROUTE) & F.col("cnpj").isNotNull())
    typed = lookups.dropDuplicates(["call_id"]).groupBy("cnpj").agg(F.count(F.lit(1)).alias("calls"))
    unanswered = typed.join(operators.select("cnpj"), "cnpj", "left_anti")
    meant = operators.select("operator_id", F.col("cnpj").alias("digits")).where("digits <> ''")
    return (
        unanswered.withColumn("digits", cnpj_digits(F.col("cnpj")))
        .join(meant, "digits", "left")
        .groupBy("cnpj", "calls")
        .agg(F.sort_array(F.collect_set("operator_id")).alias("operator_ids"))
    )


def _list_requests(calls: DataFrame) -> DataFrame:
    return calls_on(calls, LIST_ROUTE).select(
        "call_id",
        F.coalesce(F.col("page"), F.lit(DEFAULT_PAGE)).alias("page"),
        F.coalesce(F.col("limit_n"), F.lit(DEFAULT_LIMIT)).alias("limit"),
        F.coalesce(F.col("search"), F.lit("")).alias("search"),
    )


def _runs(text: Column, length: int, step: int = 1) -> Column:
    """The runs of `length` characters that start at every `step`th place of a text, and its last one; none if it is shorter."""
    last = F.greatest(F.length(text) - (length - 1), F.lit(1))
    starts = F.concat(F.sequence(F.lit(1), last, F.lit(step)), F.array(last))
    return F.when(F.length(text) >= length, F.transform(starts, lambda i: F.substr(text, i, F.lit(length)))).otherwise(F.array())


def _letter_groups(name: Column) -> Column:
    """All runs of a folded name, of every length in `RUN_LENGTHS`, and the empty text."""
    return F.array_distinct(F.concat(F.array(F.lit("")), *(_runs(name, n) for n in RUN_LENGTHS)))


def _search_groups(term: Column) -> Column:
    """Letter groups that every match of a search holds: runs of its literal parts, as long as the longest part allows.

    Long runs are rare even where all names and searches are made of the same
    words; those side by side are enough, so a long search has few. Just the empty text if there are only wildcards.
    """
    parts = F.split(fold_accents(term), "[%_]")
    longest = F.array_max(F.transform(parts, F.length))
    groups = F.when(longest < 1, F.array(F.lit("")))
    runs = [F.flatten(F.transform(parts, lambda part: _runs(part, n, n))) for n in RUN_LENGTHS]
    for own, longer in zip(runs, RUN_LENGTHS[1:]):
        groups = groups.when(longest < longer, own)
    return F.array_distinct(groups.otherwise(runs[-1]))


def search_candidates(searches: DataFrame, operators: DataFrame) -> DataFrame:
    """(search, operator_id, legal_name) of the names that hold the rarest letter group of a search.

    A name that matches a search holds all of the search's literal text. So
    they meet on the group that the fewest names have, and a search with a
    group that no name has is left out. Names are written to the checkpoint
    folder first, since they are counted and joined, and split into letter
    groups by as many tasks as there are names for.
    """
    named = operators.where(F.col("legal_name").isNotNull()).select("operator_id", "legal_name", fold_accents(F.col("legal_name")).alias("folded")).checkpoint()
    named = named.repartition(named.count() // NAMES_PER_TASK + 1, "operator_id")
    indexed = named.withColumn("letters", F.explode(_letter_groups(F.col("folded")))).drop("folded")
    frequency = indexed.groupBy("letters").agg(F.count(F.lit(1)).alias("names"))
    grouped = searches.select("search", F.explode(_search_groups(F.col("search"))).alias("letters")).join(frequency, "letters", "left")
    rarest = F.min(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "letters")).alias("rarest")
    asked = grouped.groupBy("search").agg(rarest).where("rarest.names > 0").select("search", "rarest.letters")
    return asked.join(indexed, "letters").drop("letters")


def search_matches(searches: DataFrame, operators: DataFrame) -> DataFrame:
    """(search, operator_id, rn): each distinct search text with its matches ranked by operator number."""
    pairs = search_candidates(searches, operators).where(like_contains(F.col("legal_name"), F.col("search")))
    by_search = Window.partitionBy("search").orderBy("operator_id")
    return pairs.select("search", "operator_id", F.row_number().over(by_search).alias("rn"))


def answer_list_calls(calls: DataFrame, operators: DataFrame) -> DataFrame:
    """Answer every logged list call: its page of operator numbers and the match count.

    Work is done per distinct request (search, page, limit), not per call, so
    a popular request is answered once. Only the rows of each page are
    generated, never all matches of every call.
    """
    requests = _list_requests(calls)
    valid = requests.where((F.col("page") >= 1) & (F.col("limit") >= 0))
    searches = valid.select("search").distinct()
    matches = search_matches(searches, operators)
    totals = matches.groupBy("search").agg(F.count(F.lit(1)).alias("total"))
    shapes = valid.select("search", "page", "limit").distinct().join(totals, "search", "left").withColumn(
        "total", F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    )
    start = (F.col("page").cast("bigint") - 1) * F.col("limit") + 1
    end = F.least(F.col("page").cast("bigint") * F.col("limit"), F.col("total"))
    # Only the rank range of each page is generated; an empty range yields no row.
    wanted = shapes.select(
        "search", "page", "limit", F.explode(F.when(end >= start, F.sequence(start, end))).alias("rn")
    )
    pages = (
        wanted.join(matches, ["search", "rn"])
        .groupBy("search", "page", "limit")
        .agg(F.sort_array(F.collect_list(F.struct("rn", "operator_id"))).alias("ranked"))
    )
    answers = shapes.join(pages, ["search", "page", "limit"], "left").select(
        "search", "page", "limit", "total",
        F.coalesce(F.transform("ranked", lambda r: r.getField("operator_id")), F.array().cast("array<int>")).alias(
            "operator_ids"
        ),
    )
    error = (F.col("page") < 1) | (F.col("limit") < 0)
    return requests.join(answers, ["search", "page", "limit"], "left").select(
        "call_id",
        error.alias("error"),
        F.when(~error, F.col("operator_ids")).alias("operator_ids"),
        F.when(~error, F.col("total")).alias("total"),
    )


def search_match_counts(calls: DataFrame, operators: DataFrame) -> DataFrame:
    """Per distinct search text: calls that sent it and operators it matches."""
    requests = _list_requests(calls)
    per_search = requests.groupBy("search").agg(F.count(F.lit(1)).alias("calls"))
    totals = search_matches(per_search.select("search"), operators).groupBy("search").agg(
        F.count(F.lit(1)).alias("matches")
    )
    return per_search.join(totals, "search", "left").select(
        "search", "calls", F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches")
    )
