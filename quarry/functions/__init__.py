"""Column-level helpers.  Every function takes and returns ``Column`` objects
built from Spark's own functions, so they stay inside whole-stage codegen."""

from quarry.functions.columns import (
    ceil_div,
    guarded_cosine,
    other_member,
    round_mean_half_up,
    split_field,
    strip_non_ascii,
    strip_replacement_char,
    tenths_c_to_f,
    token_count,
)
