"""Flags that select between the established cleaning rules and their corrected versions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Corrections:
    """Opt-in fixes for seven established rules that look like bugs. All are disabled by default.

    Attributes:
        reconcile_gender: set every row to the person's latest gender, as is done for ethnicity.
        keep_charge_codes: preserve the case of codes such as ``(A)(ii)`` when lowercasing charges.
        search_stay_for_reason: repair a stay's reason from its latest stint that has a valid
            one, instead of from its last stint only.
        unknown_is_not_removed: treat a stay without an outcome as not removed, instead of
            making ``previously_removed`` null on the next stay.
        recount_merged_stays: recompute ``total_num_stays``, ``first_stay`` and
            ``previously_removed`` after stays are merged. Stale counts exclude everyone who has
            a merged stay and is still in custody.
        whole_word_unknowns: null out a religion only on a whole-word match such as "unknown", not
            on any text that contains "un" or "not".
        count_days_across_stay: accumulate ``days_in_current_stay`` across transfers, instead of
            resetting it for each stint.
    """

    reconcile_gender: bool = False
    keep_charge_codes: bool = False
    search_stay_for_reason: bool = False
    unknown_is_not_removed: bool = False
    recount_merged_stays: bool = False
    whole_word_unknowns: bool = False
    count_days_across_stay: bool = False

    @classmethod
    def names(cls) -> list[str]:
        """Return the names of all flags."""
        return [field.name for field in fields(cls)]

    @classmethod
    def of(cls, names: Iterable[str]) -> Corrections:
        """Create an instance with only the named flags enabled."""
        return cls(**dict.fromkeys(names, True))


NO_CORRECTIONS = Corrections()
ALL_CORRECTIONS = Corrections.of(Corrections.names())
