"""An index that grows by batches of corpus files without being rebuilt.

Each appended batch is one folder (published atomically) holding::

    term_frequencies   (term, doc_id, tf) of the batch's lines
    files              the file names the batch ingested
    lines              one row: the batch's well-formed line count
    quarantine         the batch's malformed lines

The current index is merged on read: tf rows of all batches are summed per
(term, doc_id), so lines of a new batch that share a doc_id with earlier
lines merge into its tf; N is the sum of the batches' line counts, and df
and idf follow for every term.  Appending a batch whose files were already
ingested is rejected.  ``compact`` writes the merged state as a snapshot
that later reads start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termforge.operators.index import index_from_term_frequencies
from termforge.plans.feed_store import _BatchFolders
from termforge.plans.jobs import corpus_term_frequencies
from termforge.sources.corpus import corpus_quarantine, parse_corpus
from termforge.sources.stopwords import StopList

TF = "term string, doc_id bigint, tf bigint"
FILES = "file_name string"
LINES = "n_lines bigint"


class AlreadyAppended(ValueError):
    """The batch holds files that an earlier batch ingested."""


class AppendableIndex(_BatchFolders):
    """An index stored as batch folders of term frequencies, merged on read."""

    def ingested_files(self) -> DataFrame:
        """The file names of every appended batch."""
        return self.read("files", FILES)

    def append(self, lines: DataFrame, stopwords: StopList) -> int:
        """Add the corpus ``lines`` (with ``file_name``) as one batch; returns its id."""
        files = lines.select("file_name").distinct()
        if files.join(self.ingested_files(), "file_name", "left_semi").limit(1).count() > 0:
            raise AlreadyAppended("the batch holds files that were appended before")
        batch_id = self.next_id()
        parsed = parse_corpus(lines)
        published = self.publish(batch_id, {
            "term_frequencies": corpus_term_frequencies(parsed, stopwords),
            "files": files,
            "lines": parsed.agg(F.count(F.lit(1)).alias("n_lines")),
            "quarantine": corpus_quarantine(lines),
        })
        if not published:
            raise RuntimeError(f"batch {batch_id} was appended concurrently")
        return batch_id

    def n_docs(self) -> int:
        """N: the well-formed lines of every appended batch."""
        total = self.read("lines", LINES).agg(F.sum("n_lines")).first()[0]
        return int(total or 0)

    def _tf(self, upto: int | None = None) -> DataFrame:
        return self.read("term_frequencies", TF, upto).groupBy("term", "doc_id").agg(F.sum("tf").cast("bigint").alias("tf"))

    def term_frequencies(self) -> DataFrame:
        """(term, doc_id, tf) summed over all batches."""
        return self._tf()

    def index(self) -> DataFrame:
        """(term, postings, df, idf) over all batches."""
        return index_from_term_frequencies(self.term_frequencies(), self.n_docs())

    def merged_parts(self, upto: int) -> dict[str, DataFrame]:
        return {
            "term_frequencies": self._tf(upto),
            "files": self.read("files", FILES, upto).distinct(),
            "lines": self.read("lines", LINES, upto).agg(F.sum("n_lines").cast("bigint").alias("n_lines")),
            "quarantine": self.read("quarantine", self.part_schema("quarantine"), upto),
        }
