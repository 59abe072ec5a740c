"""Find secrets in versioned texts, scanning each content and rule only once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    Matches are taken from the left without overlaps, and short ones are
    dropped afterwards.  Raise ``version`` whenever the rule changes, so that
    contents scanned before are scanned again.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings, private keys.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)

FINDING = "struct<rule:string,start:int,end:int>"
LEDGER = {"blob": "binary", "scanned": "array<string>", "findings": f"array<{FINDING}>"}
PIECES = "array<struct<rule:string,gap:int,match:int,checked:int>>"

#: Tasks among which the versions of one content are dealt out when they get its findings.
PATH_SHARES = 16


def _pieces(text: Column, rule: Rule) -> Column:
    """Lengths, in code points, of a rule's matches, of what lies before each and of their checked group."""
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("checked"))
    return F.transform(lengths, lambda piece: F.struct(
        F.lit(rule.name).alias("rule"), piece["gap"].alias("gap"), piece["match"].alias("match"),
        piece["checked"].alias("checked"))).cast(PIECES)


def _scan_unseen(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for the contents and rules that the ledger doesn't pair yet.

    The text between matches and the matches themselves alternate, so a running
    sum of their lengths gives every position in one pass.
    """
    names = F.array(*[F.lit(rule.name) for rule in rules])
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("scanned")).alias("seen"))
    unseen = (versions.groupBy("blob").agg(F.min("path").alias("path")).join(seen, "blob", "left")
              .select("blob", "path", F.array_except(names, F.coalesce("seen", F.array())).alias("rules"))
              .filter(F.size("rules") > 0))
    texts = versions.join(unseen, ["path", "blob"])
    pieces = F.concat(*[
        F.when(F.array_contains("rules", rule.name) & F.col("text").rlike(rule.pattern), _pieces(F.col("text"), rule))
        .otherwise(F.array().cast(PIECES)) for rule in rules])
    # A row that was delivered repeatedly is told apart by its number, so that its copies don't add up.
    rows = (texts.select("blob", "rules", F.monotonically_increasing_id().alias("row"), pieces.alias("pieces"))
            .select("blob", "rules", "row", F.posexplode_outer("pieces").alias("at", "piece"))
            .select("blob", "rules", "row", "at", "piece.*").repartition("blob"))
    so_far = Window.partitionBy("blob", "row", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("match", F.lit(0))).over(so_far).cast("int")
    least = F.element_at(F.create_map(*[F.lit(part) for rule in rules for part in (rule.name, rule.least)]),
                         F.col("rule"))
    hit = F.struct("rule", (F.col("end") - F.col("match")).alias("start"), "end")
    return rows.withColumn("end", end).groupBy("blob", "row").agg(
        F.first("rules").alias("scanned"),
        F.collect_list(F.when(F.col("checked") >= least, hit)).cast(LEDGER["findings"]).alias("findings")
    ).drop("row")


def _spans_of(rule: Rule) -> Column:
    """A rule's findings in one content, from any of its ledger rows that has applied the rule."""
    own = F.filter("findings", lambda finding: finding["rule"] == rule.name)
    return F.first(F.when(F.array_contains("scanned", rule.name), own), ignorenulls=True)


def _in_order(findings: str, order: int) -> Column:
    """Findings of one rule in the form by which those of all rules are sorted."""
    return F.transform(F.coalesce(findings, F.array().cast(LEDGER["findings"])), lambda finding: F.struct(
        finding["start"].alias("start"), F.lit(order).alias("order"), finding["end"].alias("end")))


def scan_versions(versions: DataFrame, ledger_folder: str, path: str = "doc_id", text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets in every version of every path, scanning only what is new.

    ``versions`` has a row for each version of a path.  Contents are addressed
    by their SHA-256.  The ledger, a Parquet folder, holds for each content
    which rules in which version have scanned it and what they found.  One copy
    of each content that lacks a rule is scanned and appended to the ledger,
    and the findings are joined back to all paths that hold the content.  A
    ledger row is whole in itself, so a run that is cut short only leaves
    contents to scan next time.

    Returns path, blob (the SHA-256 in hex) and secrets: spans with their kind,
    in code points and with an exclusive end, ordered by start and then by the
    order of the rules.  A null text counts as empty.  Versions without a path
    are left out, and repeated rows return repeatedly.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    current = versions.filter(F.col(path).isNotNull()).select(
        F.col(path).alias("path"), F.unhex(F.sha2(content, 256)).alias("blob"), content.alias("text"))
    empty = spark.range(0).select(*[F.lit(None).cast(kind).alias(name) for name, kind in LEDGER.items()])
    empty.write.mode("ignore").parquet(ledger_folder)
    ledger = spark.read.schema(empty.schema).parquet(ledger_folder)
    _scan_unseen(current, ledger, rules).write.mode("append").parquet(ledger_folder)

    ledger = spark.read.schema(empty.schema).parquet(ledger_folder).filter(F.size("findings") > 0)
    found = ledger.groupBy("blob").agg(*[_spans_of(rule).alias(f"rule{order}") for order, rule in enumerate(rules)])
    spans = [_in_order(f"rule{order}", order + 1) for order in range(len(rules))]
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    secrets = F.transform(F.array_sort(F.concat(*spans)), lambda finding: F.struct(
        F.element_at(kinds, finding["order"]).alias("kind"),
        finding["start"].alias("start"), finding["end"].alias("end")))
    # The paths of a very common content are dealt out, and its findings go to every share.
    shares = F.explode(F.sequence(F.lit(0), F.lit(PATH_SHARES - 1)))
    found = found.select("blob", secrets.alias("secrets")).withColumn("share", shares)
    dealt = current.select("path", "blob").withColumn(
        "share", F.pmod(F.xxhash64("path"), F.lit(PATH_SHARES)).cast("int"))
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return dealt.join(found, ["blob", "share"], "left").select(
        F.col("path").alias(path), F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("secrets", nothing).alias("secrets"))
