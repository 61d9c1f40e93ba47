"""Scalar column expressions: id prefixes, quote masking, dates, money and range buckets."""

from marketlake.functions.columns import (
    epoch_to_date,
    exact_mean,
    id_prefix,
    mask_quotes,
    monday_of,
    plain_decimal_to_double,
    range_bucket,
    text_to_epoch,
    to_money,
)

__all__ = [
    "epoch_to_date",
    "exact_mean",
    "id_prefix",
    "mask_quotes",
    "monday_of",
    "plain_decimal_to_double",
    "range_bucket",
    "text_to_epoch",
    "to_money",
]
