"""Exclusion rules, numbered in the order they are applied."""

from enum import IntEnum


class ExclusionRule(IntEnum):
    """The reason a raw row is excluded from the clean stints.

    Attributes:
        NO_PERSON: the row has no person ID.
        CONFLICTING_STAY_ENDS: the person has multiple stay end times for one start date.
        NO_STAY_START: the row has no stay start.
        CONFLICTING_END_DATES: the stay has multiple end dates.
        OVERLAPPING_STAYS: the person has a stay that ends after their next one starts.
        NO_BOOKING_KEY: the row is missing its facility or book-in.
        SUPERSEDED_VERSION: another row for the same booking is open or ends later.
        ZERO_LENGTH: the stint starts and ends in the same minute.
        SEVERAL_OPEN_STAYS: the person has more than one stay without an end date.
        SEVERAL_TRANSFERRED_STAYS: the person has more than one stay that ends in a transfer.
        OPEN_INNER_STINT: the stay has an open stint that is not its last.
        OPEN_EARLIER_STAY: the person has an open stint in a stay that is not their last.
        OVERLAPPING_STINTS: the person has overlapping stints in different stays.
        SEVERAL_BIRTH_YEARS: the person's rows have conflicting birth years.
    """

    NO_PERSON = 1
    CONFLICTING_STAY_ENDS = 2
    NO_STAY_START = 3
    CONFLICTING_END_DATES = 4
    OVERLAPPING_STAYS = 5
    NO_BOOKING_KEY = 6
    SUPERSEDED_VERSION = 7
    ZERO_LENGTH = 8
    SEVERAL_OPEN_STAYS = 9
    SEVERAL_TRANSFERRED_STAYS = 10
    OPEN_INNER_STINT = 11
    OPEN_EARLIER_STAY = 12
    OVERLAPPING_STINTS = 13
    SEVERAL_BIRTH_YEARS = 14
