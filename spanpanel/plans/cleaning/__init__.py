"""Clean raw bookings into consistent per-person histories.

The stages run in a fixed order, because each rule only sees rows that passed the earlier ones:
``screening``, ``stays``, ``sequencing`` and ``attributes``. ``job`` orchestrates the stages, and
``rules`` defines the exclusion rules. Every rule is evaluated per person, so the job shuffles the
bookings only once. Columns prefixed with an underscore are temporary and are not in the output.
"""
