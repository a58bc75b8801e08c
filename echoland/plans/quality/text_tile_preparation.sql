SELECT
    row_id, x, y, z, intensity, returnnumber, numberofreturns, scandirectionflag,
    classification AS label, gpstime, scanchannel, red, green, blue, infrared
FROM ${cast_text_points}
SEMI JOIN ${complete_text_rows} USING (row_id)
