-- Each file with whether a load chooses it, and its objects (null if it is unreadable).
WITH named AS (
    SELECT *,
           max(file_name) FILTER (file_name LIKE 'combined\_%.json' ESCAPE '\')
               OVER (PARTITION BY folder) AS combined_file,
           if(file_name LIKE '%.json' AND json_valid(body), body, NULL)::JSON AS document
    FROM snapshot_files
), split AS (
    SELECT *, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), NULL) AS entries
    FROM named
)
SELECT file_id, folder, file_name, combined_file,
       file_name LIKE '%.json' AND file_name = coalesce(combined_file, file_name) AS is_chosen,
       if(len([e FOR e IN entries IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0, entries, NULL)
           AS objects
FROM split
