-- Readings whose increment is strictly between 0 and 6000.
SELECT ca, unit, scp, reading_time, entries, delta FROM ({turnstile_deltas}) WHERE delta > 0 AND delta < 6000
