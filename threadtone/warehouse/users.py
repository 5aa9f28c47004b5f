"""Assignment of stable user ids that map one-to-one to accounts."""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions import identifiers
from threadtone.operators.joins import lookup_join
from threadtone.operators.semi_joins import prune_by_keys
from threadtone.storage.scratch import materialize

_ACCOUNT_KEY = ("username", "platform_id")


@dataclass(frozen=True)
class UserIds:
    """User id assignments for a set of accounts, held as one DataFrame of users per hash probe attempt."""

    by_attempt: list[DataFrame]

    @classmethod
    def assign(cls, accounts: DataFrame, existing_users: DataFrame) -> "UserIds":
        """Look up each account's id in ``existing_users``, or assign an unused id and set ``is_new``.

        An id is a 63-bit hash of the account. With a billion accounts, the chance of any collision is about 5%.
        Collisions are resolved by open addressing: the later account probes its next hash. Subsequent loads
        resolve to the same id because existing users never release theirs.
        """
        account_key = F.struct(*_ACCOUNT_KEY)
        owner_aggs = F.min(account_key).alias("holder"), F.max("version").alias(
            "last_stored"
        )
        by_attempt = []
        for attempt in count():
            accounts = accounts.withColumn(
                "user_id", identifiers.user_id("platform_id", "username", attempt)
            )
            existing_owners = (
                prune_by_keys(existing_users, accounts, "user_id")
                .groupBy("user_id")
                .agg(*owner_aggs)
            )
            owner_key = F.coalesce(
                "holder", F.min(account_key).over(Window.partitionBy("user_id"))
            )
            probe_results = materialize(
                accounts.join(existing_owners, "user_id", "left")
                .withColumns(
                    {
                        "is_new": F.isnull("holder"),
                        "is_settled": owner_key == account_key,
                    }
                )
                .withColumn("has_returned", F.col("version") > F.col("last_stored"))
                .drop("holder", "last_stored")
            )
            by_attempt.append(probe_results.where("is_settled"))
            accounts = probe_results.where(~F.col("is_settled"))
            if accounts.isEmpty():
                return cls(by_attempt)
            new_users = by_attempt[-1].where("is_new").select("user_id", *_ACCOUNT_KEY)
            existing_users = existing_users.unionByName(
                new_users, allowMissingColumns=True
            )

    @property
    def users(self) -> DataFrame:
        """All accounts, with ``user_id``, ``is_new`` and ``has_returned`` (seen in a run after the stored version)."""
        return reduce(DataFrame.unionByName, self.by_attempt)

    def correct(self, rows: DataFrame) -> DataFrame:
        """Update ``user_id`` for accounts that were rehashed after a collision. This is usually a no-op."""
        for rehashed_users in self.by_attempt[1:]:
            assigned_ids = rehashed_users.select(
                *_ACCOUNT_KEY, F.col("user_id").alias("_assigned")
            )
            joined = lookup_join(rows, assigned_ids, _ACCOUNT_KEY, salt_by="comment_id")
            rows = joined.withColumn(
                "user_id", F.coalesce("_assigned", "user_id")
            ).drop("_assigned")
        return rows
