-- The four ids of the JSON object `doc`, each null unless it is a 64-bit integer.
if(json_type(doc, 'job_id') LIKE '%INT', try_cast(doc ->> 'job_id' AS BIGINT), NULL)
    AS job_id,
if(json_type(doc, 'publisher_id') LIKE '%INT', try_cast(doc ->> 'publisher_id' AS BIGINT), NULL)
    AS publisher_id,
if(json_type(doc, 'campaign_id') LIKE '%INT', try_cast(doc ->> 'campaign_id' AS BIGINT), NULL)
    AS campaign_id,
if(json_type(doc, 'group_id') LIKE '%INT', try_cast(doc ->> 'group_id' AS BIGINT), NULL)
    AS group_id
