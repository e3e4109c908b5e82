SELECT id, block, iucr, beat, year FROM incident_reports
