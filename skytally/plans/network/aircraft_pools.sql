WITH RECURSIVE
duties AS (
    SELECT DISTINCT tail_num, op_unique_carrier, op_carrier_fl_num, origin, dest FROM flights WHERE tail_num IS NOT NULL
),
links AS (
    SELECT DISTINCT this.tail_num AS here, other.tail_num AS there
    FROM duties AS this JOIN duties AS other USING (op_unique_carrier, op_carrier_fl_num, origin, dest)
),
reach(tail_num, member) AS (
    SELECT tail_num, tail_num FROM duties
    UNION
    SELECT tail_num, there FROM reach JOIN links ON here = member
)
SELECT tail_num, min(member) AS pool, count(*) AS pool_size FROM reach GROUP BY ALL
