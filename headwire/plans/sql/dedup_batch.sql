SELECT seq, batch_id, new_id, category, publishedat, url, reason FROM {{batch_survivors}}
