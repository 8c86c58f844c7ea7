"""Incrementally scan all file versions for secrets, once per distinct content and rule.

A ledger keys file contents (blobs) by SHA-256, and records the rule versions applied to each blob
along with their findings. A scan processes only the (blob, rule version) pairs missing from the
ledger: new content against all rules, and existing content against new or edited rules.
The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.corpus import utf8
from offerlens.llm.tasks import map_rows, stored
from offerlens.operators.newest import one_per_key
from offerlens.operators.skew import fits_broadcast, skew_aware_join
from offerlens.sources.stored import VersionedDirectory

_LEDGER_ENTRY_SCHEMA = (
    "blob binary, rule_versions array<string>,"
    " findings array<struct<start long, end long, kind string, rule_version string>>"
)


@dataclass(frozen=True)
class SecretRule:
    """Finds leftmost, non-overlapping matches whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A digest of the rule definition, so the ledger treats an edited rule as new."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each full match, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield match.span()


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identifiable by their published format.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """The scan ledger at `path`. A scan appends one directory, which is read only once complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.scans = VersionedDirectory(spark, path)

    def entries(self) -> DataFrame:
        """Return one row per scan and `blob`, with the applied `rule_versions` and `findings`."""
        return self.spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(
            *self.scans.complete()
        )

    def scan(
        self,
        file_versions: DataFrame,
        location_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Update the ledger from the `text` of all `file_versions` and return their findings.

        `location_cols` names the columns that locate a file version, such as path and commit.
        Returns these columns, `blob`, and `findings` (`kind`, `start`, `end`) sorted by start and
        then by order in `rules`. Every input row produces an output row, including duplicates and
        rows with a null location. Null text is treated as empty, other columns are ignored, and
        empty input produces empty output.
        """
        rules_by_version = {rule.version: rule for rule in rules}
        rule_versions = F.lit(list(rules_by_version)).cast("array<string>")
        blob = F.unhex(F.sha2(utf8("text"), 256)).alias("blob")
        locations = stored(
            file_versions.select(F.struct(*location_cols).alias("place"), blob)
        )

        unseen = stored(self._unseen(locations, rule_versions))
        if not unseen.isEmpty():
            contents = _get_unseen_contents(
                file_versions.select(blob, utf8("text")), unseen
            )
            new_entries = map_rows(
                contents, partial(_scan_blob, rules_by_version), _LEDGER_ENTRY_SCHEMA
            )
            self.scans.add(new_entries.write.format("parquet"))

        joined = skew_aware_join(
            locations, stored(self._findings(rule_versions)), ["blob"], "left"
        )
        findings = F.transform("findings", lambda f: F.struct(f.kind, f.start, f.end))
        return joined.select(
            "place.*",
            F.lower(F.hex("blob")).alias("blob"),
            F.coalesce(findings, F.array()).alias("findings"),
        )

    def _unseen(self, locations: DataFrame, rule_versions: Column) -> DataFrame:
        applied = F.flatten(F.collect_list("rule_versions")).alias("applied")
        scanned_blobs = self.entries().groupBy("blob").agg(applied)
        missing = F.array_except(rule_versions, F.coalesce("applied", F.array())).alias(
            "missing"
        )
        blobs = locations.select("blob").distinct().join(scanned_blobs, "blob", "left")
        return blobs.select("blob", missing).where(F.size("missing") > 0)

    def _findings(self, rule_versions: Column) -> DataFrame:
        findings = self.entries().select("blob", F.inline("findings"))
        findings = findings.withColumn(
            "rank", F.array_position(rule_versions, F.col("rule_version"))
        )
        sorted_findings = F.sort_array(
            F.collect_list(F.struct("start", "rank", "end", "kind"))
        )
        return (
            findings.where(F.col("rank") > 0)
            .groupBy("blob")
            .agg(sorted_findings.alias("findings"))
        )


def _get_unseen_contents(blobs: DataFrame, unseen: DataFrame) -> DataFrame:
    """Return one text per unseen blob, filtering before the shuffle if `unseen` can be broadcast."""
    if fits_broadcast(unseen):
        return one_per_key(blobs.join(F.broadcast(unseen), "blob"), ["blob"])
    return one_per_key(blobs, ["blob"]).join(unseen, "blob")


def _scan_blob(
    rules: Mapping[str, SecretRule], blob: bytes, content: bytes, missing: Sequence[str]
) -> Iterator[tuple]:
    text = content.decode(errors="replace")
    findings = [
        (*span, rules[version].kind, version)
        for version in missing
        for span in rules[version].spans(text)
    ]
    yield blob, list(missing), findings
