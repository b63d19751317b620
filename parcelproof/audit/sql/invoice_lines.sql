FROM clean_edi_invoices UNION ALL FROM clean_portal_invoices
