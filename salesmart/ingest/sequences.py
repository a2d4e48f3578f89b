"""Sequential ID generation for batches that arrive without IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from salesmart.operators.running import add_row_numbers
from salesmart.scratch import temporary_scratch_dir
from salesmart.sources.tables import TableStore


def append_with_ids(
    store: TableStore,
    name: str,
    df: DataFrame,
    order_by: Sequence[str],
    id_column: str,
    batch_id: str,
) -> DataFrame:
    """Assign IDs from the table's stored counter in ``order_by`` order, append the batch, and return the table.

    IDs start at 1 and have no gaps. Rerunning a batch, even an interrupted one, consumes no additional IDs.
    """
    counter_table = f"{name}_counter"
    if not store.has_batch(counter_table, batch_id):
        start_id = (
            store.read(counter_table).first().next_id
            if store.exists(counter_table)
            else 1
        )
        with temporary_scratch_dir(store.spark, "ids") as scratch:
            numbered_df = add_row_numbers(df, order_by, id_column, start_id, scratch)
            store.append(name, numbered_df, batch_id)
            store.replace(
                counter_table,
                numbered_df.agg((count("*") + start_id).alias("next_id")),
                batch_id,
            )
    return store.read(name)
