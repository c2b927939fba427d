"""Secret scans that open only the texts a trigram index points to.

Every rule is a regular expression.  ``trigram_query`` derives from it the
trigrams that any match must contain, as an AND of ORs of trigram sets.  The
index lists, for each trigram that some rule needs, the documents holding it;
intersecting these lists gives each rule's candidates, and only they are matched
against the expression.  A rule without mandatory trigrams scans every text.

All steps are DataFrame functions.  NULL texts count as empty.  Rows may share
an id or have none: candidates are looked up by id, and each row's own text is
then matched.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as parser
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


class Rule(NamedTuple):
    kind: str
    pattern: str
    # The secret is this group of the match, and shorter ones are no finding.
    group: int = 0
    min_chars: int = 1


ASSIGN = Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)", group=2, min_chars=6)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", min_chars=20)
# Runs of any length, of which those under 24 are no finding: the same as runs of 24 or more.
HEX = Rule("hex", r"[0-9a-f]{24,}")
# The whole key: all up to its END line or, where that is missing, the cipher headers and lines of
# base64 that follow.  Line ends may be written as \n, and lines quoted.  Possessive repeats keep
# long keys off the stack.
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
                   r"(?:(?:[^-]|-(?!----))*+-{5,}END [A-Z ]{0,30}PRIVATE KEY-----"
                   r"|(?:(?:\s|\\[rn])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
                   r"(?:(?:(?:[\s\"'>#*+,]|\\[rn])*+[A-Za-z0-9+/]{20,}+={0,2})++"
                   r"(?:(?:[\s\"'>#*+,]|\\[rn])++[A-Za-z0-9+/]++={0,2}(?=[\"',]*(?:[\r\n\\]|$)))?)?)")
SIGNED_TOKEN = Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY, SIGNED_TOKEN)
BASE_KINDS = ("assign", "access", "hex")

MOST_STRINGS = 32
MASK = "[SECRET]"

Query = list[list[frozenset[str]]]


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str) -> Query:
    """AND of ORs of trigram sets, in lower case, that hold for every matching text."""
    query: Query = []

    def require(strings: set[str]) -> None:
        sets = [_trigrams(s) for s in strings]
        if all(sets):
            query.append(sorted(set(sets), key=sorted))

    def strings_of(items) -> set[str] | None:
        """All strings that ``items`` can match, or None if they are too many."""
        found = {""}
        for op, value in items:
            if op is ops.LITERAL:
                part = {chr(value).lower()}
            elif op is ops.SUBPATTERN:
                part = strings_of(value[-1])
            elif op is ops.BRANCH:
                parts = [strings_of(b) for b in value[1]]
                part = None if None in parts else set().union(*parts)
            elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
                part = strings_of(value[2])
                part = None if part is None else part | {""}
            else:
                part = None
            if part is None or len(found) * len(part) > MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, part)}
        return found

    # Join neighbouring parts while their strings are few; anything else ends a run.
    run = {""}
    for item in parser.parse(pattern):
        part = strings_of([item])
        if part is None or len(run) * len(part) > MOST_STRINGS:
            require(run)
            run = part or {""}
        else:
            run = {a + b for a, b in product(run, part)}
    require(run)
    return query


def trigram_index(docs: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """(trigram, key): the documents that hold each of ``trigrams``, ignoring case."""
    lowered = docs.select(F.col(key), F.lower(F.coalesce(F.col(text), F.lit(""))).alias("_low"))
    held = F.array_compact(F.array(*[
        F.when(F.contains("_low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(key, F.explode(held).alias("trigram"))


def candidates(index: DataFrame, key: str, queries: dict[str, Query]) -> DataFrame:
    """(key, _kinds): for each document the rules whose trigram query it meets."""
    def met(query: Query) -> Column:
        met_all = F.lit(True)
        for either in query:
            met_one = F.lit(False)
            for needed in either:
                wanted = F.array(*[F.lit(t) for t in sorted(needed)])
                met_one = met_one | (F.size(F.array_except(wanted, "held")) == 0)
            met_all = met_all & met_one
        return met_all

    kinds = F.array_compact(F.array(*[F.when(met(q), F.lit(k)) for k, q in queries.items()]))
    return (index.groupBy(key).agg(F.collect_set("trigram").alias("held"))
            .select(key, kinds.alias("_kinds")).filter(F.size("_kinds") > 0))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, in n log n steps.

    Every pass combines values with those twice as far before them as the last pass did.
    """
    passes = F.sequence(F.lit(0), F.length(F.bin(F.size(values))))

    def one_pass(acc: Column, n: Column) -> Column:
        return F.transform(acc, lambda x, i: F.coalesce(
            combine(x, F.get(acc, i - F.pow(F.lit(2), n).cast("int"))), x))

    return F.aggregate(passes, values, one_pass)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Places of the rule's findings: leftmost matches first, none overlapping."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    secrets = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)

    def placed(sizes: Column) -> Column:
        # The text after the last match has no size.
        steps = F.zip_with(gaps, sizes, lambda gap, size: gap + F.coalesce(size, F.lit(0)))
        ends = let(steps, lambda s: running(s, lambda a, b: a + b))
        return F.arrays_zip(ends.alias("end"), sizes.alias("size"), secrets.alias("secret"))

    found = F.filter(let(sizes, placed), lambda m: m["secret"] >= rule.min_chars)
    return F.transform(found, lambda m: F.struct(
        (m["end"] - m["size"]).alias("start"), F.lit(order).alias("order"), m["end"].alias("end"),
        m["secret"].alias("secret")))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES, name: str = "secrets") -> DataFrame:
    """``docs`` with the findings in column ``name``: structs (start, order, end, secret), by start.

    ``start`` and ``end`` count code points, ``end`` exclusive; ``order`` is the
    rule's place in ``rules`` and ``secret`` the secret's length.
    """
    checkpoint_root(docs.sparkSession)
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for either in q for s in either for t in s})
    index = trigram_index(docs, key, text, trigrams).checkpoint()
    found = candidates(index, key, queries).withColumnRenamed(key, "_candidate")
    joined = docs.join(found, F.col(key).eqNullSafe(F.col("_candidate")), "left").drop("_candidate")
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,secret:int>>")
    spans = []
    for order, rule in enumerate(rules):
        if rule.kind in queries:
            spans.append(F.when(F.array_contains("_kinds", rule.kind), rule_spans(body, rule, order))
                         .otherwise(none))
        else:
            spans.append(F.when(body.rlike(rule.pattern), rule_spans(body, rule, order))
                         .otherwise(none))
    return joined.withColumn(name, F.array_sort(F.concat(*spans))).drop("_kinds")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every finding replaced by a mask; overlapping ones share one."""
    # In UTF-32 every character takes four bytes, so a piece is reached without reading what
    # comes before it.  The mark at the start of a piece is not part of the text.
    mark = F.unhex(F.lit("0000FEFF"))

    def piece(wide: Column, start: Column, end: Column) -> Column:
        return F.decode(F.concat(mark, F.substring(wide, start * 4 + 1, (end - start) * 4)), "UTF-32")

    def cut(wide: Column, covered: Column) -> Column:
        def before(span: Column, i: Column) -> Column:
            at = F.coalesce(F.get(covered, i - 1), F.lit(0))
            return F.when(span["start"] >= at, F.concat(piece(wide, at, span["start"]), F.lit(MASK)))

        # array_join leaves out the NULL of a finding that begins inside another.
        last = F.element_at(covered, -1)
        return F.concat(F.array_join(F.transform(spans, before), ""),
                        piece(wide, last, (F.octet_length(wide) / 4).cast("int")))

    return F.when(F.size(spans) == 0, text).otherwise(
        let(F.encode(text, "UTF-32"), lambda wide: let(
            let(F.transform(spans, lambda s: s["end"]), lambda ends: running(ends, F.greatest)),
            lambda covered: cut(wide, covered))))


def mask_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a mask in place of each secret in ``text``; all other columns stay as they are.

    Every row is kept, also those with a NULL text, and rows that share an id.
    """
    name = "secrets"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    found = find_secrets(docs, key, text, rules, name)
    return found.withColumn(text, masked(F.col(text), F.col(name))).select(docs.columns)
