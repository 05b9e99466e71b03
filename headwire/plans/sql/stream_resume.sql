SELECT seq, batch_id, if(storable, 'stored', 'rejected') AS outcome, category, publishedat, url
FROM {{batch_survivors}}
