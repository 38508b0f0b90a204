"""State constants and column expressions for the change, lock, session and job tables."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses after which a job never runs again.
TERMINAL_STATUSES = ("FINISHED", "FAILED", "CANCELED")
# Job registry statuses. The first is the default when a job has no entry.
REGISTRY_STATUSES = ("PENDING", "RUNNING", "DONE")
# Registry write operations.
REGISTRY_WRITES = ("RUNNING", "DONE", "CLEAR")
# Kinds of stored files referenced directly by a key.
PAYLOAD_KINDS = ("graph", "checkpoint")
# Placeholder used until a leader confirms its address.
UNKNOWN_ADDRESS = "unknown"
# Time after which a session expires unless renewed.
SESSION_TTL = timedelta(seconds=10)
# Maximum allowed difference between event time and ingestion time.
MAX_DELAY = timedelta(minutes=10)


def is_delete() -> Column:
    """Return whether a change deletes its key. All other operations are upserts."""
    return F.col("op").eqNullSafe("DELETE")


def is_heartbeat() -> Column:
    """Return whether a session call is a heartbeat: any successful operation other than `DESTROY`."""
    return F.col("ok") & (F.col("op") != "DESTROY")


def is_held() -> Column:
    """Return whether a session holds the lock or key. Rows with no holder may have a stale token and address."""
    return F.col("holder").isNotNull()


def lock_owner() -> Column:
    """Return a struct of holder and token, or null if the lock is not held."""
    return F.when(is_held(), F.struct("holder", "token"))


def published_address() -> Column:
    """Return the address visible to watchers, defaulting to `UNKNOWN_ADDRESS`."""
    return F.coalesce("address", F.lit(UNKNOWN_ADDRESS))


def is_confirmed() -> Column:
    """Return whether the row has a confirmed leader address."""
    return published_address() != UNKNOWN_ADDRESS


def is_within_max_delay(max_delay: timedelta = MAX_DELAY) -> Column:
    """Return whether `ts` is within `max_delay` of `received_at`, in either direction."""
    received_at = F.col("received_at")
    return F.col("ts").between(received_at - max_delay, received_at + max_delay)
