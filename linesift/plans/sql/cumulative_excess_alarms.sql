WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id_subscriber ORDER BY hour_start) AS place
    FROM subscriber_hour_totals
), balances AS (
    SELECT
        id_subscriber, place, hour_start,
        greatest(0, up_tx - down_tx) AS excess, hour_start AS building_since
    FROM numbered
    WHERE place = 1
    UNION ALL
    SELECT
        own.id_subscriber, own.place, own.hour_start,
        greatest(0, if(excess > 5000000, 0, excess) + up_tx - down_tx),
        if(excess > 5000000 OR excess = 0, own.hour_start, building_since)
    FROM balances
    JOIN numbered AS own
        ON own.id_subscriber = balances.id_subscriber AND own.place = balances.place + 1
)
SELECT id_subscriber, hour_start, excess, building_since FROM balances WHERE excess > 5000000
