SELECT line_no, client,
       if(known_id IS NULL, max(line_no) OVER (PARTITION BY file_id, cells),
          min(line_no) OVER (PARTITION BY client, known_id)) AS gift_bronze_sk,
       cell['gift_id'] AS gift_id, cell['donor_id'] AS donor_id, gift_date, gift_amount,
       cell['source_code'] AS source_code, cell['campaign_code'] AS campaign_code,
       cell['campaign_name'] AS campaign_name, cell['package_id'] AS package_id, cell['list_code'] AS list_code,
       cell['gift_type'] AS gift_type, cell['gift_channel'] AS gift_channel, cell['donor_type'] AS donor_type,
       cell['state'] AS state, cell['zip_code'] AS zip_code, cell['gift_note'] AS gift_note, cell['fund'] AS fund,
       update_ts, unreadable_cells
FROM imported_gifts
