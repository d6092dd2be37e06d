"""Incremental secret scanning over a file history, applying each rule to each distinct text only once.

A *blob* is a distinct text, addressed by its SHA-256. The ledger records which rule versions have scanned
each blob and where they matched. A run scans only the (blob, rule version) pairs missing from the ledger,
then joins all findings back to every path that contains the blob. A new revision therefore scans only its
changed files, and adding or editing a rule runs only that rule. The ledger stores offsets, never secrets.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from gridlens.llm.batches import map_text_slices
from gridlens.llm.salting import salted_join
from gridlens.llm.secret_rules import RULES, Rule
from gridlens.operators.arrow import Columns, create_small_df
from gridlens.runtime import materialize
from gridlens.sources.table import Table

SCAN_SCHEMA = "blob binary, versions array<long>, findings array<struct<version: long, start: long, end: long>>"


class SecretLedger:
    """Scan history stored in the ``blob_scans`` table, with one row per scanned blob per run.

    Each run commits atomically, so an interrupted run is safe to retry. The commit records the number
    of blobs scanned (``n_blobs``) and the number of (blob, rule) pairs (``n_pairs``).
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.scans = Table(spark, f"{folder}/blob_scans")

    def scan(
        self,
        files: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Return ``path_cols`` (e.g. file name and revision) and the ``findings`` in each row's ``text``.

        A finding has its rule's ``kind``, a ``start`` and an ``end``. Findings are sorted by start, then by
        position in ``rules``. Findings from different rules may overlap.

        Null text is treated as empty, invalid UTF-8 becomes U+FFFD, and texts are never truncated.
        Every input row produces an output row, including duplicates and rows with null path values.
        Other columns are ignored. Empty input returns an empty result.
        """
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("Give at least one rule, and each a kind of its own.")
        text = make_valid_utf8(coalesce("text", lit("")))
        contents = files.select(
            struct(*path_cols).alias("path"), text.alias("text")
        ).withColumns({"blob": unhex(sha2("text", 256)), "holder": xxhash64("path")})
        paths = materialize(contents.drop("text"))
        self._record(contents, materialize(self._unseen(paths, rules)), rules)

        path_findings = salted_join(
            paths, self._findings(rules), "blob", deal_by="holder", how="left"
        )
        return path_findings.select(
            "path.*", coalesce("findings", array()).alias("findings")
        )

    def _recorded(self) -> DataFrame:
        return (
            self.scans.read()
            if self.scans.latest()
            else create_small_df(self.spark, [], SCAN_SCHEMA)
        )

    def _unseen(self, paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return blobs with pending rule ``versions``, each with one path hash (``holder``) to read its text from."""
        scanned_versions = (
            self._recorded()
            .groupBy("blob")
            .agg(flatten(collect_list("versions")).alias("done"))
        )
        blobs = (
            paths.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned_versions, "blob", "left")
        )
        pending_versions = array_except(_versions(rules), coalesce("done", array()))
        return blobs.select(
            "blob", "holder", pending_versions.alias("versions")
        ).filter(size("versions") > 0)

    def _record(
        self, contents: DataFrame, pending: DataFrame, rules: Sequence[Rule]
    ) -> None:
        """Scan and record pending blobs. Adding ``holder`` to the join key avoids skew from blobs with many paths."""
        if pending.isEmpty():
            return
        pending_texts = contents.join(pending, ["blob", "holder"]).select(
            "blob", "versions", "text"
        )
        scanned = map_text_slices(
            pending_texts, partial(_scan, rules=rules), SCAN_SCHEMA
        ).dropDuplicates(["blob"])
        self.scans.append(scanned, n_blobs=count("*"), n_pairs=F.sum(size("versions")))

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return each blob's findings for the current rule versions, omitting blobs that have none."""
        findings = self._recorded().select("blob", inline("findings"))
        indexed = findings.withColumn(
            "rule", array_position(_versions(rules), col("version")).cast("int")
        )
        kind = element_at(lit([rule.kind for rule in rules]), col("rule")).alias("kind")
        sorted_findings = sort_array(
            collect_list(
                struct("start", "rule", struct(kind, "start", "end").alias("span"))
            )
        )
        return (
            indexed.filter("rule > 0")
            .groupBy("blob")
            .agg(sorted_findings["span"].alias("findings"))
        )


def _versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<long>")


def _scan(batch: pa.RecordBatch, rules: Sequence[Rule]) -> Columns:
    versions = batch["versions"].flatten().to_numpy()
    row_idx = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["versions"]))
    findings = [[] for _ in range(len(batch))]
    for rule in rules:
        version = rule.version
        rows = row_idx[versions == version]
        for index, start, end in rule.find(batch["text"].take(rows)):
            findings[rows[index]].append((version, start, end))
    return {"blob": batch["blob"], "versions": batch["versions"], "findings": findings}
