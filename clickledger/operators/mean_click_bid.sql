-- The mean bid of a group's clicks. Scaling before dividing keeps halves exact.
round(100 * sum(bid) FILTER (custom_track = 'click') / count(bid) FILTER (custom_track = 'click'))
    / 100
