-- Every pair of stints that share a facility and a minute, less each stint's pair with itself.
-- uses: presences
SELECT own.person AS unique_identifier, facility AS detention_facility_code,
    own.began AS detention_book_in_date_time, count(*) - 1 AS overlapping_stints,
    sum(date_diff(
        'minute', greatest(own.began, other.began), least(own.ended, other.ended)))::BIGINT
        - date_diff('minute', own.began, own.ended) AS shared_minutes,
    shared_minutes / date_diff('minute', own.began, own.ended) AS mean_others
FROM presences own JOIN presences other USING (facility)
WHERE other.began < own.ended AND own.began < other.ended
GROUP BY own.person, facility, own.began, own.ended
