"""A synthetic CSV export that violates each cleaning rule once and is small enough to verify by hand."""

from tests.rows import CSV_HEADER

CSV_EXPORT = f"""{CSV_HEADER}
701,40A,"OAK TRAY, LARGE",6,12/1/10 8:26,2.50,1,Norvessa
701,41,TIN LANTERN,6,12/1/10 8:26,3.00,1.0,Norvessa
701,41,TIN LANTERN,6,12/1/10 8:26,3.00,1,Norvessa
C702,41,TIN LANTERN,-1,12/1/10 9:41,3.00,1,Norvessa
703,42,GUEST ORDER,56,12/1/10 11:52,1.00,,Norvessa
704,42,FREE SAMPLE,10,12/1/10 11:53,0,2,Ostmark
705,42,TEA SET,20000,1/5/11 13:05,4.25,2,Ostmark
706,42,,3,1/5/11 13:06,4.25,2,Ostmark
707,40A,ASH TRAY,-2,1/5/11 13:07,2.50,2,Ostmark
707,40A,ASH TRAY,4,1/5/11 13:07,2.50,2,Ostmark
708,41,TIN LANTERN,1,some day,3.00,3,Sudria
"""
