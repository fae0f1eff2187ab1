"""Document quality profile over ``documents`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casekit.plans.fraud import crosstab_complete
from casekit.sources.tables import read_table


def document_quality_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents per source and quality class, for sources seen with both classes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    return crosstab_complete(labels.join(docs, "doc_id"), "source", "quality", [0, 1],
                             ["n_0", "n_1"])


DOCUMENT_QUALITY_CROSSTAB_SQL = """
SELECT d.source, count(*) FILTER (WHERE l.quality = 0) AS n_0,
       count(*) FILTER (WHERE l.quality = 1) AS n_1
FROM labels l JOIN documents d USING (doc_id)
WHERE d.source IS NOT NULL
GROUP BY d.source
HAVING count(*) FILTER (WHERE l.quality = 0) > 0 AND count(*) FILTER (WHERE l.quality = 1) > 0
"""
