-- Per topic partition: offset range, distinct offsets and missing offsets.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM review_messages GROUP BY topic, "partition"
