"""Column functions over ratings: completeness, the repeatable split and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the repeatable train/test split: a Lehmer-style hash of the
# (user, movie) pair. The seed is 42; a row is training data when the hash
# modulo 100 is below the training percentage.
SPLIT_USER_MULTIPLIER = 7919
SPLIT_MOVIE_MULTIPLIER = 104729
SPLIT_SEED = 42
SPLIT_FIRST_MODULUS = 1000003
SPLIT_GENERATOR = 48271
SPLIT_SECOND_MODULUS = 2147483647
SPLIT_TRAIN_PERCENT = 80

# Ratings the rating form can produce: 1.0 to 5.0 in half stars.
MIN_STARS = 1.0
MAX_STARS = 5.0

# Prefix of recommendation store keys.
SERVING_KEY_PREFIX = "user:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c: Column | str) -> Column:
    """A floating column with NaN turned into NULL, as SQL aggregates expect."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_complete(user: Column | str = "userId", movie: Column | str = "movieId",
                rating: Column | str = "rating",
                timestamp: Column | str = "timestamp") -> Column:
    """True when no field is NULL and the rating is not NaN."""
    r = _col(rating)
    return (_col(user).isNotNull() & _col(movie).isNotNull() & r.isNotNull()
            & ~F.isnan(r) & _col(timestamp).isNotNull())


def split_bucket(user: Column | str = "userId",
                 movie: Column | str = "movieId", seed: int = SPLIT_SEED) -> Column:
    """The 0..99 bucket of the repeatable split, with non-negative remainders."""
    mixed = (_col(user).cast("bigint") * F.lit(SPLIT_USER_MULTIPLIER)
             + _col(movie).cast("bigint") * F.lit(SPLIT_MOVIE_MULTIPLIER)
             + F.lit(seed))
    h = F.pmod(mixed, F.lit(SPLIT_FIRST_MODULUS)) * F.lit(SPLIT_GENERATOR)
    return F.pmod(F.pmod(h, F.lit(SPLIT_SECOND_MODULUS)), F.lit(100))


def is_training(user: Column | str = "userId", movie: Column | str = "movieId",
                train_percent: int = SPLIT_TRAIN_PERCENT,
                seed: int = SPLIT_SEED) -> Column:
    """True for rows of the training part of the repeatable split."""
    return split_bucket(user, movie, seed) < F.lit(train_percent)


def is_half_star(rating: Column | str = "rating") -> Column:
    """True for 1.0, 1.5, ..., 5.0; false for NaN and everything else."""
    r = _col(rating)
    doubled = r * 2
    return (r.isNotNull() & ~F.isnan(r) & (r >= MIN_STARS) & (r <= MAX_STARS)
            & (doubled == F.floor(doubled)))


def serving_key(user: Column | str = "userId") -> Column:
    """Store key ``user:<id>`` of a user's recommendation list."""
    return F.concat(F.lit(SERVING_KEY_PREFIX), _col(user).cast("string"))


def is_serving_key(key: Column | str = "storeKey") -> Column:
    """Whether a key is exactly ``user:`` plus a decimal integer, of any length."""
    return _col(key).rlike(r"^user:-?[0-9]+\z")


def user_from_serving_key(key: Column | str = "storeKey") -> Column:
    """The user id of a ``user:<decimal integer>`` key; NULL for others and beyond 64 bits."""
    k = _col(key)
    digits = F.regexp_extract(k, r"^user:(-?[0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def epoch_seconds(ts: Column | str | None = None) -> Column:
    """Whole epoch seconds of a timestamp (fraction dropped); now by default."""
    return F.unix_seconds(F.current_timestamp() if ts is None else _col(ts))
