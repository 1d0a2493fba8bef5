-- Delivery rows with a null mandatory column, listing those columns in order.
SELECT DISTINCT delivery_id, batch_file,
       list_filter([CASE WHEN project IS NULL THEN 'project' END, CASE WHEN subject IS NULL THEN 'subject' END,
                    CASE WHEN sample IS NULL THEN 'sample' END, CASE WHEN sample_type IS NULL THEN 'sample_type' END],
                   lambda x: x IS NOT NULL) AS null_columns
FROM count_deliveries
WHERE project IS NULL OR subject IS NULL OR sample IS NULL OR sample_type IS NULL
