SELECT DISTINCT id, loaddate,
       CASE WHEN loaddate IS NULL THEN 'no_loaddate'
            WHEN txndetailsid IS NULL THEN 'no_details_id'
            WHEN txntype IS NULL THEN 'no_type'
            WHEN transactionstatus IS NULL THEN 'no_status'
            WHEN created IS NULL THEN 'no_created_time'
            ELSE 'accepted'
       END AS outcome,
       clientid
FROM ${described_rows}
