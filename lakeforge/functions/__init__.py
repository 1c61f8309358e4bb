"""Column expressions: casts, times, CDC envelopes, seeded random text and text normalization."""

from lakeforge.functions.columns import (audit_timestamp, cast_key, decode_text, epoch_millis, pack_struct,
                                         parse_json_column,
                                         epoch_millis_to_timestamp, random_letters, seeded_hash32,
                                         shift_from_utc, subtract_interval, ts_lit, utc,
                                         year_month)

__all__ = ["audit_timestamp", "cast_key", "decode_text", "epoch_millis", "pack_struct", "parse_json_column", "epoch_millis_to_timestamp",
           "random_letters", "seeded_hash32", "shift_from_utc", "subtract_interval", "ts_lit", "utc", "year_month"]
