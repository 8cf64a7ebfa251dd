-- The landing files with their routes, and the files and records of the two datasets.
source_files AS (
    SELECT file_name AS key, *,
        CASE
            WHEN contains(file_name, 'weather') THEN 'weather'
            WHEN contains(file_name, 'incident') THEN 'incidents'
        END AS dataset
    FROM landing_files
),
source_lines AS (SELECT * FROM landing_lines),
-- include parsed_files
-- The header of each dataset; JSON Lines has none.
layouts (dataset, header) AS (
    VALUES
        ('incidents', ''),
        ('weather', 'RowID,DateTime,TempOut,HiTemp,LowTemp,OutHum,DewPt,WindSpeed,WindDir,WindRun,HiSpeed,HiDir,WindChill,HeatIndex,THWIndex,Bar,Rain,RainRate,HeatDD,CoolDD,InTemp,InHum,InDew,InHeat,InEMC,InAirDensity,WindSamp,WindTx,ISSRecpt,ArcInt')
),
dataset_files AS (SELECT * FROM files JOIN layouts USING (dataset, header)),
dataset_records AS (SELECT * FROM records JOIN layouts USING (dataset, header)),
