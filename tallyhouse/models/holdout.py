"""Split listings into training, test and imputation (``fill``) sets."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TRAIN, TEST, FILL = "train", "test", "fill"

# Hold out products whose id is divisible by this value.
TEST_SPLIT_MODULUS = 5


def assign_split(target: Column) -> Column:
    """Assign a split by product id, so duplicates of a test row never leak into training."""
    is_held_out = col("product_id") % TEST_SPLIT_MODULUS == 0
    return when(target.isNull(), FILL).when(is_held_out, TEST).otherwise(TRAIN)
