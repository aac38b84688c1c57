-- Every stored volume row of KORAUSDT.
SELECT * FROM volume_bars WHERE symbol = 'KORAUSDT'
