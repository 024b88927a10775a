-- Per order and interface step: status, latest time, rows, first error code.
SELECT * FROM stage_roll
