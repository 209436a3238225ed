"""Result tables split into final rows and pending rows that are retried on every run.

Final rows are appended to ``<name>_settled`` and never updated. Pending rows go to ``<name>_waiting``,
which each run reads in full and overwrites. The view ``<name>`` unions the two, so no join is needed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowferry.sources.layouts import DEFAULT_LAYOUT, TableLayout
from rowferry.sources.scratch import stage
from rowferry.sources.warehouse import Transaction


@dataclass(frozen=True)
class RetryTable:
    """A table whose rows are retried as long as they satisfy the SQL predicate ``waits``."""

    name: str
    waits: str
    layout: TableLayout = DEFAULT_LAYOUT

    def settled(self, txn: Transaction) -> DataFrame:
        """Read the final rows."""
        return txn.read(f"{self.name}_settled")

    def waiting(self, txn: Transaction) -> DataFrame:
        """Read the pending rows that the next run must retry."""
        return txn.read(f"{self.name}_waiting")

    def store(self, txn: Transaction, results: DataFrame) -> None:
        """Write new and all previously pending rows. Their ``change`` must be ``inserted``, ``updated`` or null."""
        count_exprs = {
            change_type: f"count_if(change = '{change_type}')"
            for change_type in ("inserted", "updated")
        }
        staged = stage(results, **count_exprs)
        df = staged.rows.drop("change")
        settled_table = f"{self.name}_settled"
        waiting_table = f"{self.name}_waiting"
        txn.append(settled_table, df.filter(f"({self.waits}) IS NOT TRUE"), self.layout)
        txn.replace(waiting_table, df.filter(self.waits))
        txn.create_view(
            self.name,
            "TABLE {settled} UNION ALL TABLE {waiting}",
            settled=settled_table,
            waiting=waiting_table,
        )
        txn.counts[self.name].update(
            {change_type: staged.metrics[change_type] for change_type in count_exprs}
        )

    def forget_above(self, txn: Transaction, watermark: int | None) -> None:
        """Delete rows whose partition value exceeds ``watermark``, or all rows if it is None."""
        if not txn.exists(self.name):
            return
        partition_col = self.layout.partition_by
        table_names = (f"{self.name}_settled", f"{self.name}_waiting")
        count_before = sum(map(txn.row_count, table_names))
        txn.replace_above(
            table_names[0], self.settled(txn).limit(0), partition_col, watermark
        )
        txn.replace(
            table_names[1],
            self.waiting(txn).filter(
                "false" if watermark is None else f"{partition_col} <= {watermark}"
            ),
        )
        txn.counts[self.name]["deleted"] += count_before - sum(
            map(txn.row_count, table_names)
        )
