SELECT doc_id, batch_id, write_id, source FROM index_writes
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY batch_id DESC, line_no DESC, pos DESC, write_id DESC) = 1
