SELECT record_id, w.rowid,
    try_cast(outhum AS SMALLINT) AS outhum,
    try_cast(windspeed AS SMALLINT) AS windspeed,
    try_cast(hispeed AS SMALLINT) AS hispeed,
    try_cast(inhum AS SMALLINT) AS inhum,
    try_cast(windsamp AS SMALLINT) AS windsamp,
    try_cast(windtx AS SMALLINT) AS windtx,
    try_cast(issrecpt AS SMALLINT) AS issrecpt,
    try_cast(arcint AS SMALLINT) AS arcint,
    list_filter([
        if(w.outhum NOT BETWEEN -32768 AND 32767, 'outhum', NULL),
        if(w.windspeed NOT BETWEEN -32768 AND 32767, 'windspeed', NULL),
        if(w.hispeed NOT BETWEEN -32768 AND 32767, 'hispeed', NULL),
        if(w.inhum NOT BETWEEN -32768 AND 32767, 'inhum', NULL),
        if(w.windsamp NOT BETWEEN -32768 AND 32767, 'windsamp', NULL),
        if(w.windtx NOT BETWEEN -32768 AND 32767, 'windtx', NULL),
        if(w.issrecpt NOT BETWEEN -32768 AND 32767, 'issrecpt', NULL),
        if(w.arcint NOT BETWEEN -32768 AND 32767, 'arcint', NULL)
    ], lambda name: name IS NOT NULL) AS overflowed
FROM weather_readings w
