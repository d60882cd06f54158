-- uses: file_inputs
-- A node's parent is the last node before it that is nested one level less deeply.
WITH files AS (
    SELECT model_name,
           regexp_extract(pmml, 'intercept="([^"]*)" targetCategory="1"', 1)::DOUBLE AS base_margin,
           regexp_extract_all(pmml, '<Segment [^>]*>|<Node [^>]*>\s*<[^>]*>|</Node>') AS tags
    FROM model_files WHERE model_name IN (SELECT model_name FROM file_inputs)
), tags AS (
    SELECT model_name, base_margin, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place
    FROM files
), opened AS (
    SELECT *,
           try_cast(regexp_extract(tag, ' id="(\d+)"', 1) AS INT) AS id,
           arg_max(id, place) FILTER (tag LIKE '<Segment%') OVER w AS tree,
           sum((tag LIKE '<Node%')::INT - (tag = '</Node>')::INT) OVER w AS depth
    FROM tags WINDOW w AS (PARTITION BY model_name ORDER BY place)
    QUALIFY tag LIKE '<Node%'
), splits AS (
    SELECT p.model_name, p.place, arg_min(c.tag, c.place) AS test,
           arg_min(c.id, c.place) AS yes_node, arg_max(c.id, c.place) AS no_node,
           regexp_extract(test, 'field="(?:scaled_)?([^"]*)"', 1) AS field_name
    FROM opened c
    ASOF JOIN opened p ON p.model_name = c.model_name AND p.depth = c.depth - 1 AND c.place > p.place
    GROUP BY 1, 2
)
SELECT model_name, base_margin, tree, id AS node, field_name AS feature, input_no, mean, scale,
       CASE regexp_extract(test, 'operator="(\w+)"', 1)
            WHEN 'lessThan' THEN '<' WHEN 'lessOrEqual' THEN '<=' END AS op,
       regexp_extract(test, 'value="([^"]*)"', 1)::DOUBLE AS threshold,
       yes_node, no_node,
       try_cast(regexp_extract(tag, 'defaultChild="(\d+)"', 1) AS INT) AS missing_node,
       try_cast(regexp_extract(tag, 'score="([^"]*)"', 1) AS DOUBLE) AS leaf
FROM opened
LEFT JOIN splits USING (model_name, place)
LEFT JOIN file_inputs USING (model_name, field_name)
